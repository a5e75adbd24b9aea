WITH RECURSIVE
-- include: payments
origin AS (SELECT src FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
trails(account, source_account, hops, arrival) AS (
    SELECT dst, src, 1, block_time FROM payments WHERE src = (FROM origin)
    UNION
    SELECT dst, source_account, hops + 1, block_time
    FROM trails JOIN payments ON src = account AND block_time >= arrival WHERE hops < 6
)
SELECT account, source_account, min(hops) AS min_hops, min(arrival) AS earliest_time
FROM trails WHERE account != source_account GROUP BY ALL
