WITH
-- include: statements
ours AS (SELECT * FROM dataset_entries WHERE database_no = 1 AND schema_name = 'test')
SELECT lower(s.table_name) AS table_name, if(min(dataset_id) IS NULL, 'added', 'present') AS outcome,
       min(dataset_id) AS existing_id, min(file_date) AS first_file_date
FROM statements s LEFT JOIN ours ON ours.table_name = lower(s.table_name)
GROUP BY 1
