WITH RECURSIVE
contents AS MATERIALIZED (SELECT DISTINCT tx_id, event_type FROM raw_events),
total AS MATERIALIZED (SELECT count(DISTINCT tx_id) FROM contents),
occurrences AS (
    SELECT tx_id, [event_type] AS members FROM contents
    UNION ALL
    SELECT tx_id, members || [event_type]
    FROM occurrences JOIN contents USING (tx_id) WHERE event_type > members[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY members, event_type) >= greatest(400, (FROM total))
)
SELECT array_to_string(members, ',') AS event_types, len(members)::INTEGER AS set_size,
       count(*) AS tx_count, count(*) / (FROM total) AS support
FROM occurrences WHERE len(members) > 1 GROUP BY members
