-- uses: ranked_customer_changes
WITH offers AS (
    SELECT cst_id, dwh_create_date AS loaded_at, cst_create_date, precedence,
           (cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date) AS content
    FROM ranked_customer_changes
    QUALIFY precedence = min(precedence) OVER (PARTITION BY cst_id, dwh_create_date)
),
outcomes AS (
    SELECT offer.loaded_at,
           CASE WHEN kept.cst_id IS NULL THEN 'inserted'
                WHEN offer.cst_create_date < kept.cst_create_date THEN 'stale'
                WHEN offer.content IS DISTINCT FROM kept.content THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM offers AS offer
    LEFT JOIN offers AS kept ON kept.cst_id = offer.cst_id AND kept.loaded_at < offer.loaded_at
    QUALIFY row_number() OVER (PARTITION BY offer.cst_id, offer.loaded_at ORDER BY kept.precedence) = 1
    UNION ALL SELECT loaded_at, 'received' FROM crm_cust_info
    UNION ALL SELECT loaded_at, 'rejected' FROM crm_cust_info WHERE cst_id IS NULL OR cst_create_date IS NULL
)
SELECT loaded_at,
       count(*) FILTER (outcome = 'received') AS received, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'unchanged') AS unchanged, count(*) FILTER (outcome = 'stale') AS stale
FROM outcomes
GROUP BY loaded_at
