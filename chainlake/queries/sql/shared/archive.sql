archive AS (
    SELECT *,
           DATE '1970-01-01' + floor(block_time / 86400)::INTEGER AS event_date,
           regexp_extract(event_type, '(?s)^(.*)\.', 1) AS contract,
           regexp_extract(event_type, '[^.]*$') AS event_name,
           list_filter(string_split(coalesce(authorizers, ''), ','), lambda a: a != '') AS cosigners
    FROM raw_events
),
