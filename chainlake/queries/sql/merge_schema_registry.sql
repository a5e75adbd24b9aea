WITH
-- include: archived_payloads
stored AS (
    SELECT registry_fields.*, coalesce(sql_type, 'VARCHAR(65535)') AS sql_type, integer_width
    FROM registry_fields LEFT JOIN tag_types USING (tag)
),
sightings AS (SELECT 0 AS scope, * FROM (FROM fields UNION ALL BY NAME FROM stored)),
-- include: merged_types
compared AS (
    SELECT m.*, s.ordinal AS old_ordinal, s.sql_type AS old_type
    FROM merged m LEFT JOIN stored s USING (event_type, field_name)
)
SELECT event_type, field_name,
       coalesce(old_ordinal,
                coalesce(max(old_ordinal) OVER (PARTITION BY event_type), -1) + row_number() OVER (
                    PARTITION BY event_type, old_ordinal ORDER BY field_pos, field_name))::INTEGER
           AS ordinal,
       old_type, sql_type,
       CASE WHEN old_type IS NULL THEN 'added' WHEN old_type != sql_type THEN 'retyped'
            ELSE 'unchanged' END AS outcome
FROM compared
