WITH
-- include: headers
days AS (
    SELECT block_date, min(height) AS first_height, max(height) AS last_height,
           count(*) AS block_count, min(height) FILTER (seconds % 86400 != 0) AS strict_first_height,
           (SELECT max(height) FROM headers WHERE sealed) AS sealed_head
    FROM headers GROUP BY block_date
)
SELECT *, coalesce(sealed_head > last_height, false) AS is_final FROM days
