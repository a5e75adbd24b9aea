cut AS (SELECT *, string_split(line, chr(9)) AS c FROM log_lines),
lines AS (
    SELECT file_date, line, len(c)::INTEGER AS cell_count,
           CASE WHEN len(c) != 8 THEN 'cell_count'
                WHEN '' IN (c[1], c[2], c[3], c[4], c[6], c[7]) THEN 'empty_cell'
                WHEN NOT regexp_full_match(c[6], '[0-9]{1,10}') THEN 'bad_time' END AS fault,
           c[1] AS block_id, c[2] AS tx_id, c[3] AS proposer, c[4] AS payer,
           nullif(c[5], '') AS authorizers, try_cast(c[6] AS BIGINT) AS block_time,
           c[7] AS event_type, nullif(c[8], '') AS payload
    FROM cut
),
