WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT 'item', NULL, NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM split WHERE side = 'item' AND len(words) > 0),
phrases AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows) WHERE side = 'document'),
hits AS (
    SELECT row_no, item_id, unnest(range(first_word, first_word + size)) AS word_no
    FROM phrases JOIN windows USING (phrase, size))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE side = 'document'
GROUP BY row_no, doc_id, n_words
