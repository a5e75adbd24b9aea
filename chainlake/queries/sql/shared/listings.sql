-- include: facts
offers AS (
    SELECT * FROM market
    WHERE event_name = 'Listed' AND listing_id IS NOT NULL AND collection IS NOT NULL
      AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY block_time, price, collection) = 1
),
listings AS (
    SELECT o.*, c.event_name AS closed_by, c.block_time AS closed_time, c.event_date AS closed_date
    FROM offers o
    LEFT JOIN market c ON c.listing_id = o.listing_id AND c.block_time >= o.block_time
                      AND c.event_name IN ('Purchased', 'Delisted')
    QUALIFY row_number() OVER (
        PARTITION BY o.listing_id ORDER BY c.block_time, c.event_name != 'Purchased') = 1
),
