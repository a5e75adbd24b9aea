WITH
-- include: facts
funded AS (
    SELECT *, (SELECT min(m.block_time) FROM moves m
               WHERE m.account = o.account AND m.change > 0 AND m.block_time >= o.block_time) AS funded
    FROM openings o
),
active AS (
    SELECT *, (SELECT min(a.block_time) FROM archive a
               WHERE a.proposer = f.account AND a.block_time >= f.funded) AS active
    FROM funded f
)
SELECT event_date AS opened_date, count(*) AS opened_accounts, count(a.funded) AS funded_accounts,
       count(a.active) AS active_accounts,
       count(*) FILTER (EXISTS (FROM market m WHERE m.event_name = 'Purchased'
                                AND m.buyer = a.account AND m.block_time >= a.active)) AS buying_accounts
FROM active a GROUP BY event_date
