-- uses: landed_lines
SELECT texts[1] AS cid, dates[2] AS bdate, texts[3] AS gen, file_path
FROM landed_lines
WHERE feed = 'erp_cust_az12' AND accepted AND is_record
