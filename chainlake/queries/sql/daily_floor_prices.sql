WITH
-- include: listings
open_days AS (
    SELECT collection, price, unnest(range(
        event_date, coalesce(closed_date, (SELECT max(event_date) + 1 FROM archive)),
        INTERVAL 1 DAY))::DATE AS event_date
    FROM listings
)
SELECT collection, event_date, count(*) AS open_listings, min(price) AS floor_price
FROM open_days GROUP BY ALL
