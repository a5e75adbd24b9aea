checked_values AS (
    SELECT f.block_id, f.tx_id, event_type, field_name, r.sql_type, f.field_value,
           CASE WHEN spark_type = 'string' THEN NULL
                WHEN NOT regexp_full_match(field_value, if(
                    spark_type LIKE '%,8)', '-?[0-9]+(\.[0-9]{1,8})?', '-?[0-9]+')) THEN 'malformed'
                WHEN CASE spark_type
                     WHEN 'smallint' THEN try_cast(field_value AS SMALLINT) IS NULL
                     WHEN 'int' THEN try_cast(field_value AS INTEGER) IS NULL
                     WHEN 'bigint' THEN try_cast(field_value AS BIGINT) IS NULL
                     WHEN 'decimal(38,0)' THEN try_cast(field_value AS DECIMAL(38, 0)) IS NULL
                     WHEN 'decimal(19,8)' THEN try_cast(field_value AS DECIMAL(19, 8)) IS NULL
                     ELSE try_cast(field_value AS DECIMAL(20, 8)) IS NULL END
                THEN 'out_of_range' END AS reason
    FROM fields f JOIN resolved r USING (event_type, field_name)
    WHERE field_value IS NOT NULL
),
