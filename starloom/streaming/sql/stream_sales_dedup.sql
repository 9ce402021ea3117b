SELECT DISTINCT * EXCLUDE (loaded_at) FROM crm_sales_details
