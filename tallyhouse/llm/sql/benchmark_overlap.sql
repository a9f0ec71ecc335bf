WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark
    WHERE text IS NOT NULL
), item_runs AS (
    SELECT item_id, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
), document_runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM document_words JOIN (SELECT DISTINCT size FROM items WHERE size > 0) ON size <= len(words)
), hits AS (
    SELECT doc_id, list_unique(flatten(list(range(start, start + size)))) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM document_runs JOIN item_runs USING (run)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0)::BIGINT AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
