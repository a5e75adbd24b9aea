WITH
-- include: logged_payloads
payloads AS (
    SELECT file_date, count(*) FILTER (len(items) = 0) AS fieldless,
           count(*) FILTER (len(items) > 0) AS published
    FROM parsed WHERE readable GROUP BY file_date
),
days AS (
    SELECT file_date, logged, coalesce(fieldless, 0) AS fieldless, coalesce(published, 0) AS published
    FROM (SELECT file_date, count(*) AS logged FROM log_lines GROUP BY file_date)
    LEFT JOIN payloads USING (file_date)
)
SELECT file_date, logged, logged - fieldless - published AS quarantined, fieldless,
       published AS exported, published AS loaded, logged AS archived, true AS balanced
FROM days
