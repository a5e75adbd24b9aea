WITH
-- include: archived_payloads
mentions AS (
    SELECT row_no, proposer AS address, 'proposer' AS mentioned_as FROM parsed
    UNION ALL SELECT row_no, payer, 'payer' FROM parsed
    UNION ALL SELECT row_no, unnest(cosigners), 'authorizer' FROM parsed
    UNION ALL
    SELECT row_no, field_value, 'field' FROM fields WHERE tag = 'Address' AND field_value IS NOT NULL
)
SELECT regexp_replace(lower(address), '^0x', '') AS account, event_type, mentioned_as,
       count(DISTINCT row_no) AS event_count, min(block_time) AS first_time,
       max(block_time) AS last_time
FROM mentions JOIN parsed USING (row_no) GROUP BY ALL
