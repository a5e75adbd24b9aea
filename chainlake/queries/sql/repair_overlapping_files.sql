WITH
-- include: archive
chosen AS (
    SELECT block_id, file_date FROM archive GROUP BY block_id, file_date
    QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY count(*) DESC, file_date DESC) = 1
)
SELECT event_date, block_id, tx_id, proposer, payer, authorizers, block_time, event_type, payload,
       file_date
FROM archive JOIN chosen USING (block_id, file_date)
