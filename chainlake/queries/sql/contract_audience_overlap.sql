WITH
-- include: archive
members AS (
    SELECT *, count(*) OVER (PARTITION BY contract) AS size
    FROM (SELECT DISTINCT contract, proposer FROM archive)
)
SELECT a.contract AS contract_a, b.contract AS contract_b, count(*) AS shared_accounts,
       count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT proposer) FROM archive) / (a.size * b.size) AS lift
FROM members a JOIN members b ON a.proposer = b.proposer AND a.contract < b.contract
GROUP BY a.contract, b.contract, a.size, b.size
