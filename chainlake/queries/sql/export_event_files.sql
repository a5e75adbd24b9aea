WITH RECURSIVE
-- include: logged_payloads
-- include: table_names
layout AS (SELECT file_date, event_type, field_name, min(field_pos) AS place FROM fields GROUP BY ALL),
cells AS (
    SELECT row_no, string_agg(coalesce(field_value, ''), chr(9) ORDER BY place, field_name) AS cells
    FROM kept JOIN layout USING (file_date, event_type) LEFT JOIN fields USING (row_no, field_name)
    GROUP BY row_no
)
SELECT file_date, table_name,
       concat_ws(chr(9), event_date, block_time, block_id, tx_id, proposer, payer,
                 coalesce(authorizers, ''), replace(cells, chr(13), ' ')) AS line
FROM kept JOIN cells USING (row_no) JOIN table_names USING (event_type)
