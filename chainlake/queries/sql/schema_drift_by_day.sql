WITH
-- include: archived_payloads
daily AS (
    SELECT event_type, event_date, field_name,
           coalesce(string_agg(DISTINCT tag, ',' ORDER BY tag) FILTER (tag != 'None'), '') AS tags
    FROM fields GROUP BY ALL
),
steps AS (
    SELECT a.event_type, a.event_date, max(b.event_date) AS previous_date
    FROM daily a JOIN daily b ON a.event_type = b.event_type AND b.event_date < a.event_date
    GROUP BY ALL
)
SELECT s.event_type, s.event_date, n.field_name, previous_date,
       CASE WHEN earlier.tags IS NULL AND later.tags IS NOT NULL THEN 'added'
            WHEN later.tags IS NULL AND earlier.tags IS NOT NULL THEN 'removed'
            WHEN earlier.tags != later.tags AND '' NOT IN (earlier.tags, later.tags) THEN 'retagged'
            END AS drift,
       earlier.tags AS old_tags, later.tags AS new_tags
FROM steps s
JOIN (SELECT DISTINCT event_type, field_name FROM daily) n ON n.event_type = s.event_type
LEFT JOIN daily later ON later.event_type = s.event_type AND later.field_name = n.field_name
                     AND later.event_date = s.event_date
LEFT JOIN daily earlier ON earlier.event_type = s.event_type AND earlier.field_name = n.field_name
                       AND earlier.event_date = previous_date
WHERE drift IS NOT NULL
