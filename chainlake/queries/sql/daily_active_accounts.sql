WITH
-- include: archive
activity AS (SELECT DISTINCT event_date, unnest([proposer] || cosigners) AS account FROM archive),
firsts AS (SELECT min(event_date) AS first_date FROM activity GROUP BY account)
SELECT event_date,
       (SELECT count(*) FROM activity a WHERE a.event_date = d.event_date) AS active_accounts,
       (SELECT count(*) FROM firsts WHERE first_date = d.event_date) AS new_accounts,
       (SELECT count(DISTINCT account) FROM activity a
        WHERE d.event_date - a.event_date BETWEEN 0 AND 6) AS weekly_accounts,
       (SELECT count(*) FROM firsts WHERE first_date <= d.event_date) AS total_accounts
FROM (SELECT DISTINCT event_date FROM archive) d
