WITH
-- include: statements
names AS (SELECT file_date, table_name FROM statements)
SELECT *, lower(table_name) AS dataset_name FROM names
