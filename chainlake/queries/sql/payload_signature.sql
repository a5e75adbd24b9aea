WITH
-- include: signatures
result AS (SELECT block_id, tx_id, event_type, signature FROM signatures)
FROM result
