-- uses: landed_lines
SELECT file_path, feed, count(*) AS record_count, count(*) FILTER (first_file < file_path) AS repeated_records,
       repeated_records = record_count AS is_copy
FROM (
    SELECT *, min(file_path) OVER (PARTITION BY feed, line_text) AS first_file
    FROM landed_lines
    WHERE accepted AND is_record
)
GROUP BY file_path, feed
HAVING repeated_records > 0
