WITH
-- include: logged_payloads
lists AS (
    SELECT row_no, list(field_name ORDER BY field_pos) AS field_names,
           list(field_value ORDER BY field_pos) AS field_values
    FROM entries GROUP BY row_no
)
SELECT event_date, block_time, block_id, tx_id, event_type, field_names, field_values
FROM kept JOIN lists USING (row_no)
