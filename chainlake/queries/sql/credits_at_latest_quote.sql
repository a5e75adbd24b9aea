WITH
-- include: facts
quotes AS (
    SELECT texts['token'] AS token, block_time AS quote_time, max(amounts['rate']) AS rate
    FROM facts WHERE event_type = 'A.0000000000000003.Rates.Quoted' AND amounts['rate'] IS NOT NULL
    GROUP BY ALL
)
SELECT tx_id, block_time, c.token, account AS receiver, amount, quote_time, rate,
       amount::DOUBLE * rate::DOUBLE AS worth
FROM (FROM moves WHERE is_credit) c
ASOF LEFT JOIN quotes q ON c.token = q.token AND c.block_time >= q.quote_time
