WITH
-- include: facts
counts AS (
    SELECT payer, count(DISTINCT tx_id) AS tx_count,
           count(DISTINCT tx_id) FILTER (sponsored) AS sponsored_txs,
           count(DISTINCT proposer) FILTER (sponsored) AS sponsored_accounts
    FROM (SELECT *, NOT list_contains([proposer] || cosigners, payer) AS sponsored FROM archive)
    GROUP BY payer
),
charges AS (
    SELECT payer, amounts['amount'] AS fee, NOT list_contains([proposer] || cosigners, payer) AS sponsored
    FROM facts WHERE event_type = 'A.0000000000000002.Fees.Charged'
)
SELECT counts.*, coalesce(sum(fee), 0) AS fees,
       coalesce(sum(fee) FILTER (sponsored), 0) AS sponsored_fees
FROM counts LEFT JOIN charges USING (payer) GROUP BY ALL
