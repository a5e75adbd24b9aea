WITH RECURSIVE
-- include: archive
signed AS (SELECT DISTINCT proposer, unnest([proposer] || cosigners) AS signer FROM archive),
links(a, b) AS MATERIALIZED (FROM signed UNION SELECT signer, proposer FROM signed),
reachable(account, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, other FROM reachable JOIN links ON a = account WHERE other < b
)
SELECT account, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reachable GROUP BY account
