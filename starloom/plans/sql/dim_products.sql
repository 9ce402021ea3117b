-- uses: scd2_product
SELECT * EXCLUDE (__START_AT, __END_AT) FROM scd2_product WHERE __END_AT IS NULL
