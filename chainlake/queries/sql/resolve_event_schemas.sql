WITH
-- include: archived_payloads
-- include: resolved_types
result AS (SELECT event_type, field_name, ordinal, sql_type, spark_type FROM resolved)
FROM result
