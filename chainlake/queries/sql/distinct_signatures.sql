WITH
-- include: signatures
result AS (
    SELECT event_type, signature, count(*) AS row_count, min(block_time) AS first_time,
           max(block_time) AS last_time
    FROM signatures GROUP BY ALL
)
FROM result
