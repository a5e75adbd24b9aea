WITH
-- include: facts
turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY tx_id, block_time, token, amount, is_credit ORDER BY account NULLS LAST) AS turn
    FROM moves
)
SELECT tx_id, block_time, token, amount, d.account AS sender, c.account AS receiver,
       CASE WHEN c.is_credit IS NULL THEN 'debit_only' WHEN d.is_credit IS NULL THEN 'credit_only'
            ELSE 'transfer' END AS kind
FROM (FROM turns WHERE NOT is_credit) d
FULL JOIN (FROM turns WHERE is_credit) c USING (tx_id, block_time, token, amount, turn)
