WITH
-- include: record_events
head AS (SELECT max(height) FROM block_headers WHERE sealed)
SELECT height, block_id, count(*) AS event_count, count(DISTINCT tx_id) AS tx_count
FROM record_events WHERE tx_found AND height <= (FROM head) GROUP BY ALL
