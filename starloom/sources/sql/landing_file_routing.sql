-- uses: landed_lines
SELECT file_path, feed,
       CASE WHEN feed IS NULL THEN 'ignored' WHEN accepted THEN 'accepted' ELSE 'bad_header' END AS status,
       count(*) FILTER (is_record) AS record_count
FROM landed_lines
GROUP BY ALL
