WITH
-- include: record_events
misses AS (SELECT * FROM record_events WHERE NOT tx_found)
SELECT block_id, event_pos, tx_id, event_type, proposer, payer
FROM record_events e
WHERE NOT EXISTS (FROM misses m WHERE m.block_id = e.block_id AND m.event_pos <= e.event_pos)
