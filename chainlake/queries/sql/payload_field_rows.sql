WITH
-- include: archived_payloads
result AS (
    SELECT block_id, tx_id, event_type, field_pos, field_name, is_optional, tag, sql_type,
           field_value
    FROM entries
)
FROM result
