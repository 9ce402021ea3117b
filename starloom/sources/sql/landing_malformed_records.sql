-- uses: landed_lines
WITH typed_positions (feed, id_at, int_at, date_at) AS (
    VALUES ('crm_cust_info', [1], [], [7]), ('crm_prd_info', [1], [4], [6]),
           ('crm_sales_details', [3], [4, 5, 6, 7, 8, 9], []), ('erp_loc_a101', [], [], []),
           ('erp_cust_az12', [], [], [2]), ('erp_px_cat_g1v2', [], [], [])
)
SELECT file_path, line_no, feed,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quoting'
            WHEN len(texts) < len(header) THEN 'too_few_cells'
            WHEN len(texts) > len(header) THEN 'too_many_cells'
            WHEN len([i FOR i IN id_at IF texts[i] IS NOT NULL AND ids[i] IS NULL])
               + len([i FOR i IN int_at IF texts[i] IS NOT NULL AND ints[i] IS NULL])
               + len([i FOR i IN date_at IF texts[i] IS NOT NULL AND dates[i] IS NULL]) > 0 THEN 'bad_value'
       END AS reason,
       line_text
FROM landed_lines
JOIN typed_positions USING (feed)
WHERE accepted AND is_record AND reason IS NOT NULL
