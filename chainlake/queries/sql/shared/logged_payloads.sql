-- include: lines
source AS (
    SELECT *, DATE '1970-01-01' + (block_time // 86400)::INTEGER AS event_date
    FROM lines WHERE fault IS NULL
),
-- include: payloads
