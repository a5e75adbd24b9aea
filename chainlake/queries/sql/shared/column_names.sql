column_claims AS MATERIALIZED (
    SELECT scope, event_type, field_name,
           if(lower(field_name) IN
                  ('date', 'timestamp', 'blockid', 'txid', 'proposer', 'payer', 'authorizer'),
              'new' || field_name, field_name) AS base,
           row_number() OVER (PARTITION BY scope, event_type ORDER BY field_name) AS turn
    FROM resolved
),
column_names AS (
    SELECT turn, scope, event_type, field_name, base AS column_name, []::VARCHAR[] AS taken
    FROM column_claims WHERE turn = 1
    UNION ALL
    SELECT c.turn, c.scope, c.event_type, c.field_name,
           list_filter(
               list_transform(range(1, c.turn + 1), lambda n: if(n = 1, c.base, c.base || '_' || n)),
               lambda name: NOT list_contains(t.taken || [lower(t.column_name)], lower(name)))[1],
           t.taken || [lower(t.column_name)]
    FROM column_names t
    JOIN column_claims c ON c.turn = t.turn + 1 AND c.scope = t.scope AND c.event_type = t.event_type
),
