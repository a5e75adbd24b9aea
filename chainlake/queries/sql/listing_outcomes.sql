WITH
-- include: listings
outcomes(closed_by, outcome) AS (VALUES ('Purchased', 'sold'), ('Delisted', 'withdrawn'))
SELECT listing_id, collection, price, block_time AS listed_time, coalesce(outcome, 'open') AS outcome,
       closed_time - block_time AS seconds_open
FROM listings LEFT JOIN outcomes USING (closed_by)
