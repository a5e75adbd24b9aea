WITH
-- include: archived_payloads
sets AS (SELECT event_type, contract, list(DISTINCT lower(field_name)) AS names FROM fields GROUP BY ALL)
SELECT a.event_type AS type_a, b.event_type AS type_b,
       len(list_intersect(a.names, b.names))::INTEGER AS shared_fields,
       shared_fields / (len(a.names) + len(b.names) - shared_fields) AS jaccard
FROM sets a JOIN sets b ON a.event_type < b.event_type AND a.contract != b.contract
WHERE 5 * shared_fields >= 3 * (len(a.names) + len(b.names) - shared_fields)
