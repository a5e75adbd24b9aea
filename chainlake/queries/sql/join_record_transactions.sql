WITH
-- include: record_events
result AS (SELECT * FROM record_events)
FROM result
