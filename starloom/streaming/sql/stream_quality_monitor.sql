SELECT loaded_at::DATE AS load_date, expectation, count(*) AS row_count, count(*) FILTER (fails) AS failed,
       failed / row_count AS failure_rate, 100 * failed > 5 * row_count AS alert
FROM (
    SELECT loaded_at, 'valid_sls_ord_num' AS expectation, sls_ord_num IS NULL AS fails FROM crm_sales_details
    UNION ALL SELECT loaded_at, 'positive_quantity', coalesce(sls_quantity, 0) <= 0 FROM crm_sales_details
)
GROUP BY load_date, expectation
