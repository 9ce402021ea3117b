-- The CRM rows that were their customer's latest when they were loaded.
-- uses: ranked_customer_changes
SELECT *
FROM ranked_customer_changes AS change
WHERE NOT EXISTS (
    SELECT 1 FROM ranked_customer_changes AS rival
    WHERE rival.cst_id = change.cst_id AND rival.dwh_create_date <= change.dwh_create_date
      AND rival.precedence < change.precedence
)
