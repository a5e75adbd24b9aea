WITH
-- include: facts
swaps AS (
    SELECT *, amounts['base'] AS base, amounts['quote'] AS quote, quote::DOUBLE / base::DOUBLE AS price
    FROM facts WHERE event_name = 'Swapped' AND base > 0 AND quote > 0
)
SELECT contract AS pool, floor(block_time / 3600)::BIGINT * 3600 AS hour_start,
       first(price ORDER BY block_time, tx_id, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY block_time, tx_id, price) AS close_price,
       sum(quote)::DOUBLE / sum(base)::DOUBLE AS mean_price, sum(base) AS base_volume,
       count(*) AS swap_count
FROM swaps GROUP BY ALL
