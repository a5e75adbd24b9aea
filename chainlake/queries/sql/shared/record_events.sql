records AS (SELECT * FROM (SELECT DISTINCT * FROM block_records) JOIN block_headers USING (block_id)),
unnested AS (
    SELECT height, block_id, block_time, unnest(events, recursive := true),
           (generate_subscripts(events, 1) - 1)::INTEGER AS event_pos
    FROM records WHERE error IS NULL AND collection_count > 0
),
record_events AS (
    SELECT height, event_pos, block_id, e.tx_id, proposer, payer,
           if(t.tx_id IS NULL, NULL, coalesce(list_aggregate(authorizers, 'string_agg', ','), ''))
               AS authorizers,
           block_time, event_type, rtrim(decode(payload), chr(10)) AS payload,
           t.tx_id IS NOT NULL AS tx_found
    FROM unnested e LEFT JOIN (SELECT DISTINCT * FROM chain_transactions) t ON e.tx_id = t.tx_id
),
