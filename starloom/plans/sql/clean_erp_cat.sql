SELECT id, trim(cat, ' ') AS cat, trim(subcat, ' ') AS subcat, trim(maintenance, ' ') AS maintenance,
       loaded_at AS dwh_create_date
FROM erp_px_cat_g1v2
