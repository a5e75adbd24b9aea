WITH
-- include: record_events
matched AS (SELECT * FROM record_events WHERE tx_found)
SELECT block_id, tx_id, proposer, payer, nullif(authorizers, '') AS authorizers, block_time,
       event_type, nullif(translate(payload, chr(9) || chr(10) || chr(13), '   '), '') AS payload
FROM matched
