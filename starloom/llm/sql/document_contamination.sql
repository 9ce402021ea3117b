WITH texts AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS pieces
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), words AS (
    SELECT * EXCLUDE (piece), regexp_replace(piece, '^[\x00-\x2F\x3A-\x60\x7B-\x7F]*', '') AS word,
        (sum(length(piece)) OVER (PARTITION BY text_no ORDER BY place))::BIGINT AS end_char
    FROM (SELECT * EXCLUDE (pieces), unnest(pieces) AS piece, unnest(range(len(pieces))) AS place FROM texts)
), runs AS MATERIALIZED (
    SELECT doc_id, item_id, place, word, end_char - length(word) AS start_char,
        list(word) OVER thirteen AS ahead, list(end_char) OVER thirteen AS ends
    FROM words WINDOW thirteen AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), windows AS (
    SELECT item_id, word, len(ahead) AS width, ahead AS phrase
    FROM runs WHERE doc_id IS NULL AND (place = 0 OR len(ahead) = 13)
), phrases AS MATERIALIZED (
    SELECT doc_id, place AS first_word, place + width AS end_word, start_char, ends[width] AS end_char,
        ahead[:width] AS phrase
    FROM runs JOIN (SELECT DISTINCT word, width FROM windows) USING (word)
    WHERE doc_id IS NOT NULL AND width <= len(ahead)
), occurrences AS (
    SELECT * EXCLUDE (phrase), first_word >= max(end_word) OVER (
        PARTITION BY doc_id ORDER BY first_word RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM phrases JOIN windows USING (phrase)
), spans AS (
    SELECT doc_id,
        {'first_word': min(first_word), 'end_word': max(end_word), 'start': min(start_char), 'end': max(end_char)} span
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doc_id ORDER BY first_word) AS span_no FROM occurrences)
    GROUP BY doc_id, span_no
), hits AS (
    SELECT doc_id, sum(span.end_word - span.first_word)::BIGINT AS hit_words, list(span ORDER BY span) AS spans
    FROM spans GROUP BY doc_id
), found AS (
    SELECT doc_id, count(DISTINCT item_id) AS n_items, string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, coalesce(len(pieces), 0) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(hits.spans, []) AS spans
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
