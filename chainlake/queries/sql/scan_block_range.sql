WITH
-- include: headers
head AS (SELECT max(height) FROM headers WHERE sealed)
SELECT height, block_id, block_date, collection_count FROM headers WHERE height <= (FROM head)
