WITH
-- include: facts
sales AS (
    FROM (SELECT DISTINCT collection, item_id, block_time, tx_id, seller, buyer
          FROM market WHERE event_name = 'Purchased')
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT s.*, min(s.block_time - earlier.block_time) AS seconds_since_sold
FROM sales s
JOIN sales earlier ON earlier.collection = s.collection AND earlier.item_id = s.item_id
    AND earlier.seller = s.buyer AND s.block_time - earlier.block_time BETWEEN 0 AND 604800
GROUP BY ALL
