WITH RECURSIVE
-- include: archived_payloads
-- include: table_names
judged AS (
    SELECT dataset_id, table_name,
           CASE WHEN lower(table_name) NOT IN (SELECT lower(table_name) FROM table_names)
                THEN 'retired'
                WHEN table_name != lower(table_name) THEN 'miscased'
                WHEN dataset_id > min(dataset_id) OVER (PARTITION BY table_name) THEN 'duplicate'
           END AS reason
    FROM dataset_entries WHERE database_no = 1 AND schema_name = 'test'
)
SELECT * FROM judged WHERE reason IS NOT NULL
