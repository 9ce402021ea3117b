-- uses: clean_crm_prd
WITH periods AS (
    SELECT prd_key AS product_number, cat_id, prd_start_dt AS first_day, coalesce(prd_end_dt, 'infinity') AS last_day
    FROM clean_crm_prd
    WHERE prd_key <> ''
),
marked AS (
    SELECT *, first_day <= last_day AND (
                  SELECT count(*) FROM periods AS other
                  WHERE other.product_number = own.product_number AND other.first_day <= other.last_day
                    AND other.first_day <= own.last_day AND own.first_day <= other.last_day
              ) > 1 AS is_overlapping
    FROM periods AS own
)
SELECT product_number, count(*) AS row_count, count(*) - count(first_day) AS undated_rows,
       count(*) FILTER (last_day < first_day) AS inverted_rows, count(*) FILTER (is_overlapping) AS overlapping_rows,
       count(DISTINCT cat_id) AS category_count
FROM marked
GROUP BY product_number
HAVING undated_rows + inverted_rows + overlapping_rows > 0
