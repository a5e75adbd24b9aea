WITH
-- include: record_events
result AS (SELECT height, event_pos, tx_id, event_type, payload FROM record_events)
FROM result
