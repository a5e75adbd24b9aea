WITH
-- include: facts
known AS (SELECT * FROM moves WHERE account IS NOT NULL)
SELECT token, account, sum(change) AS balance, count(*) AS movement_count, max(block_time) AS last_time
FROM known GROUP BY ALL
