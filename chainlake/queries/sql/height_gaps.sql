WITH
-- include: headers
steps AS (
    SELECT height + 1 AS gap_start, lead(height) OVER chain - 1 AS gap_end,
           seconds AS time_before, lead(seconds) OVER chain AS time_after
    FROM headers WINDOW chain AS (ORDER BY height)
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_count, time_before, time_after
FROM steps WHERE gap_end >= gap_start
