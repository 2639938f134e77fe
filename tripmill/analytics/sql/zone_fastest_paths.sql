WITH RECURSIVE direct AS (
  SELECT PULocationID AS from_location, DOLocationID AS to_location,
         list(duration_seconds ORDER BY duration_seconds)[(count(*) + 1) // 2] AS direct_seconds
  FROM {{enriched_clean_trips}}
  WHERE duration_seconds > 0 AND PULocationID <> DOLocationID
  GROUP BY PULocationID, DOLocationID
  HAVING count(*) >= 3
), paths(from_location, to_location, travel_seconds, legs) USING KEY (from_location, to_location) AS (
  SELECT *, 1 FROM direct
  UNION ALL
  SELECT paths.from_location, direct.to_location,
         min(paths.travel_seconds + direct_seconds), min(paths.legs) + 1
  FROM paths
  JOIN direct ON direct.from_location = paths.to_location
  LEFT JOIN recurring.paths known
    ON known.from_location = paths.from_location AND known.to_location = direct.to_location
  WHERE direct.to_location <> paths.from_location
    AND (paths.travel_seconds + direct_seconds >= known.travel_seconds) IS NOT TRUE
  GROUP BY paths.from_location, direct.to_location
)
SELECT * FROM paths LEFT JOIN direct USING (from_location, to_location)
