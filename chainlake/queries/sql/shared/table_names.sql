table_claims AS MATERIALIZED (
    SELECT event_type, replace(event_type, '.', '_') AS base,
           row_number() OVER (ORDER BY event_type) AS turn
    FROM (SELECT DISTINCT event_type FROM kept)
),
table_names AS (
    SELECT turn, event_type, base AS table_name, []::VARCHAR[] AS taken
    FROM table_claims WHERE turn = 1
    UNION ALL
    SELECT c.turn, c.event_type,
           list_filter(
               list_transform(range(1, c.turn + 1), lambda n: if(n = 1, c.base, c.base || '_' || n)),
               lambda name: NOT list_contains(t.taken || [lower(t.table_name)], lower(name)))[1],
           t.taken || [lower(t.table_name)]
    FROM table_names t JOIN table_claims c ON c.turn = t.turn + 1
),
