WITH
-- include: logged_payloads
seen AS (
    SELECT DISTINCT file_date, event_type, field_name, field_pos, tag, sql_type, integer_width
    FROM fields
),
sightings AS (
    SELECT days.file_date AS scope, seen.*
    FROM (SELECT DISTINCT file_date FROM kept) days JOIN seen ON seen.file_date <= days.file_date
),
-- include: merged_types
history AS (
    SELECT *, lag(sql_type) OVER (PARTITION BY event_type, field_name ORDER BY scope) AS old_type,
           min(scope) OVER (PARTITION BY event_type) AS created
    FROM resolved
)
SELECT scope AS file_date, event_type, field_name,
       CASE WHEN scope = created THEN 'create' WHEN old_type IS NULL THEN 'add' ELSE 'retype' END
           AS migration,
       old_type, sql_type AS new_type
FROM history WHERE old_type IS DISTINCT FROM sql_type
