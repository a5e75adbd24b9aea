WITH
-- include: archived_payloads
-- include: resolved_types
-- include: checked_values
result AS (SELECT * FROM checked_values WHERE reason IS NOT NULL)
FROM result
