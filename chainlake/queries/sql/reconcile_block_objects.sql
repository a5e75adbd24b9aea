WITH
-- include: headers
covered AS (SELECT block_date FROM headers WHERE has_object)
SELECT block_id || '.cbor' AS object_name, 'missing' AS finding, height
FROM headers WHERE NOT has_object AND block_date IN (FROM covered)
UNION ALL
SELECT object_name, if(ends_with(object_name, '.cbor'), 'orphan', 'stray'), NULL
FROM block_objects WHERE object_name NOT IN (SELECT block_id || '.cbor' FROM headers)
