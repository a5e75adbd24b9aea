WITH
-- include: archive
result AS (
    SELECT (3 - bit_count(grouping(event_date, contract, event_name)))::INTEGER AS depth,
           event_date, contract, event_name, count(*) AS event_count,
           count(DISTINCT tx_id) AS tx_count, count(DISTINCT proposer) AS proposer_count
    FROM archive GROUP BY ROLLUP (event_date, contract, event_name)
)
FROM result WHERE event_count > 0
