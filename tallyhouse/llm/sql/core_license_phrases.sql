WITH places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest([CASE
        WHEN words[i + 1:i + 2] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN words[i + 1:i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END FOR i IN range(len(words))]) AS label
    FROM document_words
), found AS (
    SELECT doc_id, count(*) AS places, min(start) AS first_word, max(start) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM document_words LEFT JOIN found USING (doc_id)
