WITH RECURSIVE
-- include: archived_payloads
-- include: table_names
names AS (SELECT event_type, table_name FROM table_names)
SELECT *, table_name || '_csv' AS object_name, lower(table_name) AS dataset_name FROM names
