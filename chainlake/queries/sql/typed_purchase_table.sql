WITH
-- include: archived_payloads
cells AS (
    SELECT row_no, map_from_entries(list((field_name, field_value))) AS texts,
           map_from_entries(list((field_name, if(regexp_full_match(field_value, '-?[0-9]+'),
               try_cast(field_value AS DECIMAL(38, 0)), NULL)))) AS integers
    FROM fields WHERE event_type = 'A.0000000000000001.Market.Purchased' GROUP BY row_no
)
SELECT event_date AS "Date", block_time AS "Timestamp", block_id AS "BlockID", tx_id AS "TxID",
       proposer AS "Proposer", payer AS "Payer", authorizers AS "Authorizer",
       integers['id'] AS id, texts['collection'] AS collection, integers['item'] AS item,
       if(regexp_full_match(texts['price'], '-?[0-9]+(\.[0-9]{1,8})?'),
          try_cast(texts['price'] AS DECIMAL(20, 8)), NULL) AS price,
       texts['seller'] AS seller, texts['buyer'] AS buyer, texts['payer'] AS newpayer
FROM kept JOIN cells USING (row_no)
