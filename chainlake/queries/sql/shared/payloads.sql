column_types(tags, sql_type, spark_type, integer_width) AS (VALUES
    (['Int8', 'Int16', 'UInt8', 'Word8'], 'INT2', 'smallint', 1),
    (['Int32', 'UInt16', 'Word16'], 'INT4', 'int', 2),
    (['Int64', 'UInt32', 'Word32'], 'INT8', 'bigint', 3),
    (['Int', 'Int128', 'Int256', 'UInt', 'UInt64', 'UInt128', 'UInt256', 'Word64'],
     'NUMERIC(38, 0)', 'decimal(38,0)', 4),
    (['Fix64'], 'NUMERIC(19,8)', 'decimal(19,8)', NULL),
    (['UFix64'], 'NUMERIC(20,8)', 'decimal(20,8)', NULL),
    (['Address'], 'CHAR(18)', 'string', NULL),
    (['String'], 'VARCHAR(65535)', 'string', NULL)
),
tag_types AS (SELECT unnest(tags) AS tag, sql_type, integer_width FROM column_types),
documents AS (
    SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$.value.fields') AS field_list
    FROM source
),
parsed AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
           json_extract(field_list, '$[*]') AS items,
           coalesce(json_type(field_list) = 'ARRAY' AND len(list_filter(
               json_extract(field_list, '$[*]'),
               lambda item: json_type(item, '$.name') IS DISTINCT FROM 'VARCHAR')) = 0,
               false) AS readable
    FROM documents
),
kept AS (SELECT * FROM parsed WHERE readable AND len(items) > 0),
nodes AS (
    SELECT *, json_extract_string(item, '$.value.type') IS NOT DISTINCT FROM 'Optional' AS is_optional,
           json_extract(item, if(is_optional, '$.value.value', '$.value')) AS node
    FROM (
        SELECT * EXCLUDE (items, field_list, payload), unnest(items) AS item,
               (generate_subscripts(items, 1) - 1)::INTEGER AS field_pos
        FROM kept
    )
),
tagged AS (
    SELECT * EXCLUDE (item, node), json_extract_string(item, '$.name') AS field_name,
           if(json_type(node, '$.value') = 'VARCHAR', json_extract_string(node, '$.value'), NULL)
               AS raw_text,
           coalesce(if(raw_text IS NULL, NULL, json_extract_string(node, '$.type')), 'None') AS tag,
           nullif(translate(raw_text, chr(9) || chr(10), '  '), '') AS field_value
    FROM nodes
),
entries AS (
    SELECT tagged.*, coalesce(sql_type, 'VARCHAR(65535)') AS sql_type, integer_width
    FROM tagged LEFT JOIN tag_types USING (tag)
),
fields AS (
    SELECT * REPLACE (min(field_pos) OVER same_name AS field_pos)
    FROM entries
    WINDOW same_name AS (PARTITION BY row_no, field_name)
    QUALIFY entries.field_pos = max(entries.field_pos) OVER same_name
),
