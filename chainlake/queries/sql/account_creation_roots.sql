WITH RECURSIVE
-- include: facts
creators AS MATERIALIZED (SELECT account, creator FROM openings),
lineage AS (
    SELECT account, creator AS root_account, 1 AS generation
    FROM creators WHERE creator NOT IN (SELECT account FROM creators)
    UNION ALL
    SELECT c.account, root_account, generation + 1 FROM lineage l JOIN creators c ON c.creator = l.account
),
families AS (SELECT *, count(*) OVER (PARTITION BY root_account) AS family_size FROM lineage)
SELECT account, creator, root_account, generation, family_size
FROM creators LEFT JOIN families USING (account)
