headers AS (
    SELECT *, floor(epoch(block_ts))::BIGINT AS seconds,
           DATE '1970-01-01' + floor(epoch(block_ts) / 86400)::INTEGER AS block_date,
           block_id || '.cbor' IN (SELECT object_name FROM block_objects) AS has_object
    FROM block_headers
),
