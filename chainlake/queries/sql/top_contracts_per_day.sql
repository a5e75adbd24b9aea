WITH
-- include: archive
days AS (SELECT event_date, count(DISTINCT proposer) AS proposers FROM archive GROUP BY ALL),
contracts AS (
    SELECT event_date, contract, count(DISTINCT proposer) AS proposer_count, count(*) AS event_count
    FROM archive GROUP BY ALL
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date
                          ORDER BY proposer_count DESC, event_count DESC, contract)::INTEGER AS place,
       contract, proposer_count, event_count, proposer_count / proposers AS reach
FROM contracts JOIN days USING (event_date) QUALIFY place <= 10
