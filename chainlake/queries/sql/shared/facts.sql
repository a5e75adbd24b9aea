-- include: archived_payloads
-- Each kept row with its fields as text, as exact amounts and as accounts.
facts AS (
    SELECT row_no, tx_id, block_time, event_date, event_type, contract, event_name, proposer, payer,
           cosigners,
           map_from_entries(list((field_name, field_value))) AS texts,
           map_from_entries(list((field_name, if(
               regexp_full_match(field_value, '[0-9]{1,12}(\.[0-9]{1,8})?'),
               try_cast(field_value AS DECIMAL(20, 8)), NULL)))) AS amounts,
           map_from_entries(list((field_name, regexp_replace(field_value, '^0x', '')))) AS accounts
    FROM fields GROUP BY ALL
),
moves AS (
    SELECT tx_id, block_time, event_date, contract AS token, event_name = 'Credited' AS is_credit,
           if(is_credit, accounts['to'], accounts['from']) AS account, amounts['amount'] AS amount,
           if(is_credit, amount, -amount) AS change
    FROM facts WHERE event_name IN ('Debited', 'Credited') AND amount IS NOT NULL
),
market AS (
    SELECT event_name, tx_id, block_time, event_date, texts['id'] AS listing_id,
           texts['collection'] AS collection, texts['item'] AS item_id, amounts['price'] AS price,
           accounts['seller'] AS seller, accounts['buyer'] AS buyer
    FROM facts WHERE contract = 'A.0000000000000001.Market'
),
receipts AS (
    SELECT contract AS collection, texts['id'] AS item_id, accounts['to'] AS owner_account,
           block_time, tx_id
    FROM facts WHERE event_name = 'ItemReceived' AND item_id IS NOT NULL
),
openings AS (
    SELECT accounts['address'] AS account, proposer AS creator, block_time, event_date
    FROM facts WHERE event_type = 'core.AccountOpened' AND account IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY block_time, proposer) = 1
),
