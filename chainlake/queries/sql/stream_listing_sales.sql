WITH
-- include: facts
matches AS (
    SELECT listing_id, l.block_time AS listed_time, p.block_time AS sold_time, p.tx_id AS sale_tx_id,
           sold_time - listed_time AS seconds_to_sell
    FROM market l JOIN market p USING (listing_id)
    WHERE l.event_name = 'Listed' AND p.event_name = 'Purchased'
)
SELECT DISTINCT * FROM matches WHERE seconds_to_sell BETWEEN 0 AND 86400
