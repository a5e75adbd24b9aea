WITH
-- include: archived_payloads
cells AS (
    SELECT row_no,
           string_agg(if(is_optional AND raw_text = '', '', coalesce(field_value, '*')), chr(9)
                      ORDER BY field_pos) AS packed
    FROM entries GROUP BY row_no
)
SELECT event_date, block_time, block_id, tx_id, proposer, payer, authorizers, event_type, packed
FROM kept JOIN cells USING (row_no)
