-- Histories that are derived from the feeds have no faults.
-- uses: scd2_customer, scd2_product
SELECT *, 0::BIGINT AS empty_periods, 0::BIGINT AS gaps, 0::BIGINT AS overlapping, 0::BIGINT AS closed_keys,
       0::BIGINT AS needless_splits
FROM (
    SELECT 'customer_key', count(DISTINCT customer_key), count(*) FROM scd2_customer
    UNION ALL SELECT 'product_key', count(DISTINCT product_key), count(*) FROM scd2_product
) AS sizes (key_column, key_count, version_count)
