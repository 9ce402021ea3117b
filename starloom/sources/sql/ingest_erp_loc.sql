-- uses: landed_lines
SELECT texts[1] AS cid, texts[2] AS cntry, file_path
FROM landed_lines
WHERE feed = 'erp_loc_a101' AND accepted AND is_record
