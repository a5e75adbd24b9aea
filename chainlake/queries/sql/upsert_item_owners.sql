WITH
-- include: facts
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY collection, item_id
        ORDER BY block_time DESC, tx_id DESC, owner_account DESC NULLS LAST) AS age
    FROM receipts
)
SELECT collection, item_id, owner_account, block_time AS since_time, tx_id FROM ranked WHERE age = 1
