WITH
-- include: archived_payloads
counts AS (SELECT tag, count(*) AS entry_count, sql_type FROM entries GROUP BY ALL)
SELECT counts.*, spark_type FROM counts JOIN column_types USING (sql_type)
