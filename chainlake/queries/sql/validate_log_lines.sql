WITH
-- include: logged_payloads
unreadable AS (SELECT * FROM parsed WHERE NOT readable)
SELECT file_date, line, cell_count, fault AS reason FROM lines WHERE fault IS NOT NULL
UNION ALL
SELECT file_date, line, cell_count, 'unreadable_payload' FROM unreadable
