WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM documents
),
judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed,
           trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10 AS is_removed
    FROM lines
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_removed), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
