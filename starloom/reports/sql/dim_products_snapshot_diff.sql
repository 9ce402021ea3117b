-- uses: scd2_product
WITH earlier AS (
    SELECT * FROM scd2_product WHERE __START_AT <= '2023-01-01' AND coalesce(__END_AT, 'infinity') > '2023-01-01'
),
later AS (
    SELECT * FROM scd2_product WHERE __START_AT <= '2024-07-01' AND coalesce(__END_AT, 'infinity') > '2024-07-01'
)
SELECT later.product_key, if(earlier.product_key IS NULL, 'added', 'changed') AS change_type,
       [name FOR name IN [if(earlier.cost <> later.cost, 'cost', NULL),
                          if(earlier.category <> later.category, 'category', NULL),
                          if(earlier.subcategory <> later.subcategory, 'subcategory', NULL),
                          if(earlier.maintenance <> later.maintenance, 'maintenance', NULL),
                          if(earlier.product_line <> later.product_line, 'product_line', NULL)]
        IF name IS NOT NULL] AS changed_columns,
       earlier.cost AS old_cost, later.cost AS new_cost,
       earlier.category AS old_category, later.category AS new_category
FROM later
LEFT JOIN earlier ON earlier.product_key = later.product_key
WHERE change_type = 'added' OR len(changed_columns) > 0
