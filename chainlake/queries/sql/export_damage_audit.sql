WITH
-- include: archived_payloads
flags AS (
    SELECT event_type, field_name, contains(field_value, '"') AS has_quote,
           contains(field_value, '*') AS has_asterisk, contains(field_value, chr(13)) AS has_return,
           field_value != trim(field_value, ' ') AS has_space, strlen(field_value) > 65535 AS is_long
    FROM fields WHERE field_value IS NOT NULL
)
SELECT event_type, field_name, count(*) AS value_count, count(*) FILTER (has_quote) AS with_quote,
       count(*) FILTER (has_asterisk) AS with_asterisk, count(*) FILTER (has_return) AS with_return,
       count(*) FILTER (has_space) AS with_outer_space, count(*) FILTER (is_long) AS too_long,
       count(*) FILTER (has_quote OR has_asterisk OR has_return OR has_space OR is_long)
           AS damaged_count
FROM flags GROUP BY ALL HAVING damaged_count > 0
