WITH
-- include: headers
covered AS (SELECT block_date FROM headers WHERE has_object)
SELECT height, block_id FROM headers WHERE NOT has_object AND block_date IN (FROM covered)
