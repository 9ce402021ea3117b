WITH spellings (column_name, raw_value) AS (
    SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
),
meanings (coded_column, code, meaning) AS (
    VALUES ('cst_marital_status', 'S', 'Single'), ('cst_marital_status', 'M', 'Married'),
           ('cst_gndr', 'F', 'Female'), ('cst_gndr', 'M', 'Male'),
           ('prd_line', 'M', 'Mountain'), ('prd_line', 'R', 'Road'), ('prd_line', 'T', 'Touring'),
           ('prd_line', 'S', 'Other Sales'),
           ('gen', 'F', 'Female'), ('gen', 'FEMALE', 'Female'), ('gen', 'M', 'Male'), ('gen', 'MALE', 'Male'),
           ('cntry', 'DE', 'Germany'), ('cntry', 'US', 'United States'), ('cntry', 'USA', 'United States')
)
SELECT column_name, raw_value,
       coalesce(meaning, if(column_name = 'cntry', nullif(trim(raw_value, ' '), ''), NULL), 'n/a') AS clean_value,
       count(*) AS row_count
FROM spellings
LEFT JOIN meanings
    ON coded_column = column_name AND code = trim(if(column_name = 'cntry', raw_value, upper(raw_value)), ' ')
GROUP BY ALL
