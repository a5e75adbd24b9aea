-- include: archived_payloads
signatures AS (
    SELECT row_no, block_id, tx_id, event_type, block_time,
           string_agg('{"' || field_name || '": "' || sql_type || '"}', chr(9) ORDER BY field_pos)
               AS signature
    FROM entries GROUP BY ALL
),
