WITH
-- include: payments
private AS (FROM edges QUALIFY count(*) OVER (PARTITION BY dst) <= 100),
payees AS (SELECT *, count(*) OVER (PARTITION BY src) AS size FROM private QUALIFY size >= 4)
SELECT a.src AS account_a, b.src AS account_b, count(*) AS shared_payees,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM payees a JOIN payees b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size HAVING jaccard >= 0.5
