WITH
-- include: archived_payloads
hourly AS (SELECT *, floor(block_time / 3600)::BIGINT * 3600 AS hour_start FROM parsed)
SELECT event_type, hour_start, count(*) AS event_count,
       count(*) FILTER (NOT readable) AS unreadable_count,
       count(*) FILTER (file_date > event_date) AS late_count
FROM hourly GROUP BY ALL
