WITH windows AS (
    SELECT proposer, tx_id, (floor(block_time / 900)::BIGINT - unnest(range(4))) * 900 AS window_start
    FROM raw_events
)
SELECT proposer, window_start, count(DISTINCT tx_id) AS tx_count
FROM windows GROUP BY ALL HAVING tx_count >= 3
