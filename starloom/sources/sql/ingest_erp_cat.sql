-- uses: landed_lines
SELECT texts[1] AS id, texts[2] AS cat, texts[3] AS subcat, texts[4] AS maintenance, file_path
FROM landed_lines
WHERE feed = 'erp_px_cat_g1v2' AND accepted AND is_record
