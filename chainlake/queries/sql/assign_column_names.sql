WITH RECURSIVE
-- include: archived_payloads
-- include: resolved_types
-- include: column_names
result AS (SELECT event_type, field_name, column_name FROM column_names)
FROM result
