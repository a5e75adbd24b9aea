WITH RECURSIVE
-- include: logged_payloads
-- include: resolved_types
-- include: checked_values
-- include: table_names
-- include: column_names
sizes AS (SELECT event_type, count(*) AS row_count, count(authorizers) AS signed FROM kept GROUP BY 1),
all_columns AS (
    SELECT event_type, unnest(range(7)) AS ordinal,
           unnest(['Date', 'Timestamp', 'BlockID', 'TxID', 'Proposer', 'Payer', 'Authorizer'])
               AS column_name,
           unnest(['date', 'bigint', 'string', 'string', 'string', 'string', 'string']) AS spark_type,
           unnest(repeat([row_count], 6) || [signed]) AS filled_count
    FROM sizes
    UNION ALL
    SELECT event_type, ordinal + 7, column_name, spark_type, count(field_value) FILTER (reason IS NULL)
    FROM resolved
    JOIN column_names USING (event_type, field_name)
    LEFT JOIN checked_values USING (event_type, field_name)
    GROUP BY ALL
)
SELECT lower(table_name) AS dataset_name, ordinal::INTEGER AS ordinal, column_name, spark_type,
       row_count, filled_count
FROM all_columns JOIN sizes USING (event_type) JOIN table_names USING (event_type)
