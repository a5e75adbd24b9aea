WITH
-- include: archived_payloads
result AS (
    SELECT block_id, tx_id, proposer, payer, authorizers, block_time, event_type, payload, file_date
    FROM kept
)
FROM result
