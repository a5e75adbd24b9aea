WITH
-- include: archived_payloads
commonest AS (
    SELECT event_type, field_name, field_value AS top_value, count(*) AS times
    FROM fields WHERE field_value IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY event_type, field_name ORDER BY count(*) DESC, field_value) = 1
)
SELECT event_type, field_name, count(*) AS present_count, count(field_value) AS filled_count,
       count(DISTINCT field_value) AS distinct_count, min(strlen(field_value))::INTEGER AS min_bytes,
       max(strlen(field_value))::INTEGER AS max_bytes, top_value, coalesce(times, 0) AS top_count
FROM fields LEFT JOIN commonest USING (event_type, field_name) GROUP BY ALL
