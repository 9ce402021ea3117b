WITH priced AS (SELECT * FROM crm_sales_details WHERE sls_prd_key IS NOT NULL AND sls_price > 0),
medians AS (
    SELECT sls_prd_key, list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY sls_prd_key
    HAVING count(*) >= 10
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_price, loaded_at, median_price,
       CASE WHEN sls_price > 5::BIGINT * median_price THEN 'high'
            WHEN 5::BIGINT * sls_price < median_price THEN 'low' END AS direction
FROM priced
JOIN medians USING (sls_prd_key)
WHERE direction IS NOT NULL
