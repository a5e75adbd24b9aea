WITH
-- include: logged_payloads
lists AS (SELECT row_no, list(field_value ORDER BY field_pos) AS field_values FROM entries GROUP BY 1)
SELECT file_date, event_date, block_time, block_id, tx_id, proposer, payer, authorizers, event_type,
       field_values
FROM kept JOIN lists USING (row_no)
