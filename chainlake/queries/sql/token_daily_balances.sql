WITH
-- include: facts
days AS (
    SELECT token, account, event_date, coalesce(sum(amount) FILTER (is_credit), 0) AS credited,
           coalesce(sum(amount) FILTER (NOT is_credit), 0) AS debited
    FROM moves WHERE account IS NOT NULL GROUP BY ALL
)
SELECT *, sum(credited - debited) OVER (PARTITION BY token, account ORDER BY event_date) AS balance
FROM days
