WITH
-- include: lines
good AS (SELECT * FROM lines WHERE fault IS NULL)
SELECT * EXCLUDE (line, cell_count, fault) FROM good
