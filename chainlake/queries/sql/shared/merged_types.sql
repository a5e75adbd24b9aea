-- Merges the types in `sightings` per scope, event type and field.
merged AS (
    SELECT scope, event_type, field_name, min(field_pos) AS field_pos,
           CASE WHEN count(DISTINCT sql_type) FILTER (tag != 'None') = 1
                THEN max(sql_type) FILTER (tag != 'None')
                WHEN bool_and(integer_width IS NOT NULL) FILTER (tag != 'None')
                THEN arg_max(sql_type, integer_width)
                ELSE 'VARCHAR(65535)' END AS sql_type
    FROM sightings GROUP BY scope, event_type, field_name
),
resolved AS (
    SELECT merged.*, spark_type,
           (row_number() OVER (PARTITION BY scope, event_type ORDER BY field_pos, field_name) - 1)
               ::INTEGER AS ordinal
    FROM merged JOIN column_types USING (sql_type)
),
