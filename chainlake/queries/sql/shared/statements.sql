statements AS (
    SELECT *, string_split(line, ' ')[6][6:] AS table_name FROM ddl_lines
    WHERE starts_with(line, 'create table if not exists test.') AND ends_with(line, ' );')
),
