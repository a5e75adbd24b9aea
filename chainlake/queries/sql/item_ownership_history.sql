WITH
-- include: facts
handovers AS (
    SELECT * FROM receipts WHERE owner_account IS NOT NULL
    QUALIFY owner_account IS DISTINCT FROM lag(owner_account) OVER (
        PARTITION BY collection, item_id ORDER BY block_time, tx_id, owner_account)
)
SELECT collection, item_id, (row_number() OVER item)::INTEGER AS holding_no, owner_account,
       block_time AS valid_from, lead(block_time) OVER item AS valid_to
FROM handovers
WINDOW item AS (PARTITION BY collection, item_id ORDER BY block_time, tx_id, owner_account)
