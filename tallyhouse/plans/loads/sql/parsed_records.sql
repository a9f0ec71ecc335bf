-- Every record in a feed's folder: its field texts, their values spelled in ISO form, and its errors.
WITH numbered AS (
    SELECT relative_path, record_text,
           row_number() OVER (PARTITION BY relative_path ORDER BY record_no) - 1 AS file_row_number,
           regexp_extract_all(',' || record_text, ',\s*("(?:[^"]|"")*"|[^,]*)', 1) AS cells
    FROM landing_records
    WHERE trim(record_text, ' ') <> ''
), placed AS (
    SELECT * EXCLUDE (cells, names, types),
           unnest(names) AS field, unnest(types) AS kind, unnest(cells[1:len(names)]) AS cell,
           generate_subscripts(names, 1) AS place
    FROM numbered
    JOIN feed_layouts ON starts_with(relative_path, folder)
    WHERE file_row_number > 0
), unquoted AS (
    SELECT *,
           if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), regexp_replace(cell, '\s+$', '')) AS bare,
           CASE WHEN bare NOT IN ('', 'NULL', 'null') THEN bare END AS txt
    FROM placed
), converted AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN txt
        WHEN kind = 'timestamp' AND regexp_full_match(txt, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(txt, '%m/%d/%Y %H:%M')::VARCHAR
        WHEN kind = 'date' AND regexp_full_match(txt, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(txt, '%m/%d/%Y')::DATE::VARCHAR
        WHEN field = 'price_date' AND regexp_full_match(txt, '\d{4}-\d\d-\d\d') THEN TRY_CAST(txt AS DATE)::VARCHAR
        WHEN NOT regexp_full_match(txt, '[+-]?(\d+\.?\d*|\.\d+)') THEN NULL
        WHEN kind = 'decimal(18,4)' THEN TRY_CAST(txt AS DECIMAL(18, 4))::VARCHAR
        WHEN kind = 'decimal(18,6)' THEN TRY_CAST(txt AS DECIMAL(18, 6))::VARCHAR
        WHEN kind = 'decimal(18,8)' THEN TRY_CAST(txt AS DECIMAL(18, 8))::VARCHAR
        WHEN kind = 'decimal(10,4)' THEN TRY_CAST(txt AS DECIMAL(10, 4))::VARCHAR
        WHEN kind = 'decimal(10,6)' THEN TRY_CAST(txt AS DECIMAL(10, 6))::VARCHAR
    END AS iso,
    txt IS NOT NULL AND iso IS NULL AND field <> 'maturity_date' AS is_bad
    FROM unquoted
)
SELECT relative_path, file_row_number, feed,
       arg_min(field, place) FILTER (is_bad) AS error_field,
       arg_min(txt, place) FILTER (is_bad) AS error_value,
       count(*) FILTER (is_bad)::INTEGER AS bad_fields,
       record_text,
       list(txt ORDER BY place) AS texts,
       list(iso ORDER BY place) AS typed
FROM converted
GROUP BY relative_path, file_row_number, feed, record_text
