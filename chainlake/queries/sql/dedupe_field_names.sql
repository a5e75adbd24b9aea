WITH
-- include: archived_payloads
result AS (SELECT DISTINCT event_type, field_name, field_pos, tag FROM fields)
FROM result
