-- uses: clean_erp_loc
SELECT cid, dwh_create_date, max(cntry) AS cntry FROM clean_erp_loc GROUP BY ALL
