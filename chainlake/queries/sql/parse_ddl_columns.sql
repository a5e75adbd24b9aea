WITH
-- include: statements
pieces AS (
    SELECT file_date, table_name, parts, unnest(range((len(parts) - 1) // 2))::INTEGER AS ordinal
    FROM (SELECT *, string_split(line[:-4], '"') AS parts FROM statements)
),
definitions AS (SELECT *, trim(parts[2 * ordinal + 3], ' ,') AS definition FROM pieces)
SELECT DISTINCT file_date, table_name, ordinal, parts[2 * ordinal + 2] AS column_name,
       regexp_replace(definition, ' NOT NULL$', '') AS sql_type,
       ends_with(definition, ' NOT NULL') AS is_required
FROM definitions
