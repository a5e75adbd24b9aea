WITH
-- include: facts
holders AS (
    SELECT token, account, sum(change) AS balance, count(*) OVER (PARTITION BY token) AS n,
           row_number() OVER (PARTITION BY token ORDER BY sum(change), account DESC) AS i
    FROM moves WHERE account IS NOT NULL GROUP BY token, account HAVING balance > 0
)
SELECT token, n AS holder_count, sum(balance) AS total_held, arg_max(account, i) AS top_holder,
       (sum(balance) FILTER (i > n - 10))::DOUBLE / total_held::DOUBLE AS top_ten_share,
       sum((2 * i - n - 1) * balance::DOUBLE) / (n * total_held::DOUBLE) AS gini
FROM holders GROUP BY token, n
