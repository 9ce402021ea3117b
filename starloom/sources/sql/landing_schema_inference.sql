-- uses: landed_lines
SELECT feed, header[i] AS column_name,
       CASE count(texts[i]) FILTER (is_record)
           WHEN 0 THEN 'string'
           WHEN count(ints[i]) FILTER (is_record) THEN 'int'
           WHEN count(ids[i]) FILTER (is_record) THEN 'bigint'
           WHEN count(dates[i]) FILTER (is_record) THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       count(DISTINCT file_path) AS file_count,
       count(texts[i]) FILTER (is_record) AS filled_cells,
       count(ids[i]) FILTER (is_record) AS integer_cells,
       count(dates[i]) FILTER (is_record) AS date_cells
FROM (SELECT *, generate_subscripts(header, 1) AS i FROM landed_lines)
WHERE feed IS NOT NULL AND header[i] <> ''
GROUP BY feed, header[i]
