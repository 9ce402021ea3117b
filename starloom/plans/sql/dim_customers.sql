-- uses: scd2_customer
SELECT * EXCLUDE (__START_AT, __END_AT) FROM scd2_customer WHERE __END_AT IS NULL
