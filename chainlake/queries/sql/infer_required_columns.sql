WITH
-- include: archived_payloads
-- include: resolved_types
sizes AS (SELECT event_type, count(*) AS event_count FROM kept GROUP BY event_type),
counts AS (
    SELECT event_type, field_name, event_count, event_count - count(*) AS absent_count,
           count(*) - count(field_value) AS null_count, bool_or(is_optional) AS ever_optional
    FROM fields JOIN sizes USING (event_type) GROUP BY 1, 2, 3
)
SELECT counts.*,
       sql_type || if(absent_count + null_count = 0 AND NOT ever_optional, ' NOT NULL', '')
           AS column_type
FROM counts JOIN resolved USING (event_type, field_name)
