-- include: archive
source AS (SELECT * FROM archive),
-- include: payloads
