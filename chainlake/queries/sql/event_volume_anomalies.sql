WITH
-- include: archive
calendar AS (
    SELECT DISTINCT contract, unnest(generate_series(
        (SELECT min(event_date) FROM archive), (SELECT max(event_date) FROM archive),
        INTERVAL 1 DAY))::DATE AS event_date
    FROM (SELECT DISTINCT contract FROM archive)
),
counts AS (
    SELECT contract, event_date, count(tx_id) AS event_count
    FROM calendar LEFT JOIN archive USING (contract, event_date) GROUP BY ALL
)
SELECT d.contract, d.event_date, d.event_count, avg(h.event_count) AS baseline,
       stddev_samp(h.event_count) AS spread, (d.event_count - baseline) / nullif(spread, 0) AS z_score
FROM counts d JOIN counts h ON h.contract = d.contract AND d.event_date - h.event_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3 HAVING count(*) = 7
