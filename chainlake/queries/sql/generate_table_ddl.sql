WITH RECURSIVE
-- include: logged_payloads
sightings AS (SELECT file_date AS scope, * FROM fields),
-- include: merged_types
-- include: table_names
-- include: column_names
bodies AS (
    SELECT scope AS file_date, event_type,
           string_agg('"' || replace(column_name, '"', '""') || '" ' || sql_type, ', '
                      ORDER BY ordinal) AS body
    FROM resolved JOIN column_names USING (scope, event_type, field_name) GROUP BY ALL
)
SELECT file_date, event_type, table_name,
       'create table if not exists test.' || table_name || ' ( "Date" DATE NOT NULL, '
       || '"Timestamp" INT4 NOT NULL, "BlockID" VARCHAR(128) NOT NULL, "TxID" TEXT NOT NULL, '
       || '"Proposer" CHAR(16) NOT NULL, "Payer" CHAR(16) NOT NULL, "Authorizer" TEXT , '
       || body || ' );' AS ddl
FROM bodies JOIN table_names USING (event_type)
