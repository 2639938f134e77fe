WITH trips AS (
  SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM trips_reissued)
  UNION ALL BY NAME
  SELECT * FROM trips_reissued
)
SELECT * FROM {{clean_by_file}}
