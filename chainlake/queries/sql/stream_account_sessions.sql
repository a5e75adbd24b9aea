WITH
gaps AS (
    SELECT *, block_time - lag(block_time) OVER (PARTITION BY proposer ORDER BY block_time) AS gap
    FROM raw_events
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY proposer ORDER BY block_time) AS session_no
    FROM gaps
)
SELECT proposer, min(block_time) AS session_start, max(block_time) AS session_end,
       count(*) AS event_count, count(DISTINCT tx_id) AS tx_count
FROM numbered GROUP BY proposer, session_no
