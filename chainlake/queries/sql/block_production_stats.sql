WITH
-- include: headers
intervals AS (
    SELECT h.*, epoch_us(h.block_ts) - epoch_us(parent.block_ts) AS micros
    FROM headers h LEFT JOIN headers parent ON parent.height = h.height - 1
)
SELECT floor(seconds / 3600)::BIGINT * 3600 AS hour_start, count(*) AS block_count,
       count(*) FILTER (collection_count <= 0) AS idle_blocks, count(micros) AS interval_count,
       avg(micros) AS mean_micros, quantile_disc(micros, 0.5) AS median_micros,
       max(micros) AS max_micros
FROM intervals GROUP BY 1
