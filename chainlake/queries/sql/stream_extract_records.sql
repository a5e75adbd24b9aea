WITH
-- include: record_events
matched AS (SELECT * FROM record_events WHERE tx_found)
SELECT block_id, event_pos, block_time, tx_id, event_type, proposer, payer FROM matched
