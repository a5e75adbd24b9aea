WITH
-- include: headers
-- include: archive
filings AS (
    SELECT block_id, min(event_date) AS first_day, min(file_date) AS first_filed,
           count(DISTINCT file_date) AS times_filed
    FROM archive GROUP BY block_id
)
SELECT coalesce(headers.block_date, first_day) AS block_date,
       count(times_filed) AS archived_blocks, count(*) - count(times_filed) AS absent_blocks,
       count(*) FILTER (height IS NULL) AS headerless_blocks,
       count(*) FILTER (first_filed > coalesce(headers.block_date, first_day)) AS late_blocks,
       count(*) FILTER (times_filed > 1) AS refiled_blocks
FROM headers FULL JOIN filings USING (block_id)
WHERE times_filed > 0 OR collection_count > 0
GROUP BY 1 HAVING archived_blocks > 0
