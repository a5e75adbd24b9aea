WITH RECURSIVE
-- include: payments
links AS MATERIALIZED (
    FROM edges UNION SELECT dst, src FROM edges
    UNION SELECT src, src FROM edges UNION SELECT dst, dst FROM edges
),
votes(step, account, community) AS (
    SELECT DISTINCT 0, src, src FROM links
    UNION ALL
    SELECT step + 1, dst, community
    FROM votes JOIN links ON src = account WHERE step < 10 GROUP BY step, dst, community
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1
)
SELECT account, community, count(*) OVER (PARTITION BY community) AS community_size
FROM votes WHERE step = 10
