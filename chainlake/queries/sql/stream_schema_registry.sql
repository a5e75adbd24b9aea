WITH
-- include: archived_payloads
-- include: resolved_types
spans AS (
    SELECT event_type, field_name, count(*) AS row_count, min(block_time) AS first_time,
           max(block_time) AS last_time
    FROM fields GROUP BY ALL
)
SELECT event_type, field_name, sql_type, row_count, first_time, last_time
FROM resolved JOIN spans USING (event_type, field_name)
