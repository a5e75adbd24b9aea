WITH
-- include: archived_payloads
layouts AS (
    SELECT row_no, event_type, block_time, list(field_name ORDER BY field_pos) AS names
    FROM entries GROUP BY ALL
),
founding AS (
    SELECT event_type, list_filter(names, lambda n, i: list_position(names, n) = i) AS expected
    FROM layouts
    QUALIFY row_number() OVER (
        PARTITION BY event_type ORDER BY block_time, array_to_string(names, ',')) = 1
)
SELECT event_type, array_to_string(expected, ',') AS table_fields,
       count(*) FILTER (names = expected) AS aligned_rows,
       count(*) FILTER (len(names) != len(expected)) AS wrong_width_rows,
       count(*) FILTER (len(names) = len(expected) AND names != expected) AS shifted_rows
FROM layouts JOIN founding USING (event_type) GROUP BY ALL
