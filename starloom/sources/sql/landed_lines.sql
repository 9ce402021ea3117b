-- Every archived line with its cells, its file's header and the feed that the file belongs to.
WITH feeds (feed, folder, suffix, names) AS (
    VALUES
        ('crm_cust_info', 'crm/', 'cust_info.csv',
         'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date'),
        ('crm_prd_info', 'crm/', 'prd_info.csv', 'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt'),
        ('crm_sales_details', 'crm/', 'sales_details.csv',
         'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price'),
        ('erp_loc_a101', 'erp/', 'LOC_A101.csv', 'cid,cntry'),
        ('erp_cust_az12', 'erp/', 'CUST_AZ12.csv', 'cid,bdate,gen'),
        ('erp_px_cat_g1v2', 'erp/', 'PX_CAT_G1V2.csv', 'id,cat,subcat,maintenance')
),
split AS (
    SELECT *,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM landing_lines
),
headed AS (
    SELECT *, first(cells) OVER file AS first_cells, row_number() OVER file = 1 AS is_header
    FROM split
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, line_no, line_text, feed,
       [lower(if(place = 1, ltrim(name, chr(65279)), name)) FOR name, place IN first_cells] AS header,
       header = string_split(names, ',') AS accepted,
       NOT is_header AND NOT regexp_full_match(line_text, '[ \t\n\v\f\r]*') AS is_record,
       [nullif(cell, '') FOR cell IN cells] AS texts,
       [CASE WHEN regexp_full_match(cell, '[+-]?\d+') THEN try_cast(cell AS BIGINT) END FOR cell IN cells] AS ids,
       [try_cast(id AS INTEGER) FOR id IN ids] AS ints,
       [CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' THEN try_cast(cell AS DATE) END
        FOR cell IN cells] AS dates
FROM headed
LEFT JOIN feeds
    ON starts_with(file_path, folder) AND ends_with(file_path, suffix) AND NOT regexp_matches(file_path, '/[_.]')
