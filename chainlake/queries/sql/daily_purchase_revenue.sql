WITH
-- include: facts
purchases AS (SELECT * FROM market WHERE event_name = 'Purchased')
SELECT event_date, count(*) AS purchase_count, coalesce(sum(price), 0) AS revenue,
       count(DISTINCT buyer) AS buyer_count
FROM purchases GROUP BY event_date
