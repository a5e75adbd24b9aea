WITH RECURSIVE
-- include: payments
vertices AS MATERIALIZED (
    SELECT account, count(*) FILTER (receives) AS in_degree,
           count(*) FILTER (NOT receives) AS out_degree, count(*) OVER () AS n
    FROM (SELECT src AS account, false AS receives FROM edges UNION ALL SELECT dst, true FROM edges)
    GROUP BY account
),
-- Each vertex sends a share along its edges, and tells itself its score if it has none.
routes AS MATERIALIZED (
    SELECT src, dst, 1 / out_degree AS weight, 0 AS stranded FROM edges JOIN vertices ON account = src
    UNION ALL
    SELECT account, account, 0, (out_degree = 0)::INTEGER FROM vertices
),
ranks(step, account, score) AS (
    SELECT 0, account, 1 / n FROM vertices
    UNION ALL
    SELECT step + 1, dst,
           (0.15 + 0.85 * sum(sum(score * stranded)) OVER ()) / count(*) OVER ()
           + 0.85 * sum(score * weight)
    FROM ranks JOIN routes ON src = account WHERE step < 20 GROUP BY step, dst
)
SELECT account, score, in_degree, out_degree FROM ranks JOIN vertices USING (account) WHERE step = 20
