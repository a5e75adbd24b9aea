WITH
-- include: logged_payloads
cells AS (
    SELECT row_no, string_agg(coalesce(field_value, ''), chr(9) ORDER BY field_pos) AS cells
    FROM entries GROUP BY row_no
)
SELECT file_date, replace(event_type, '.', '_') || '_csv' AS object_name,
       translate(concat_ws(chr(9), event_date, block_time, block_id, tx_id, proposer, payer,
                           coalesce(authorizers, ''), cells), chr(13) || '"*', ' ') AS line
FROM kept JOIN cells USING (row_no)
