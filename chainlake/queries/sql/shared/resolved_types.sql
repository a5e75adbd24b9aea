sightings AS (SELECT 0 AS scope, * FROM fields),
-- include: merged_types
