SELECT trip_end, LocationID, count(*) AS row_count,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM (
  SELECT 'pickup' AS trip_end, PULocationID AS LocationID, source_file FROM trips
  UNION ALL SELECT 'dropoff', DOLocationID, source_file FROM trips
) ANTI JOIN zones USING (LocationID)
WHERE LocationID IS NOT NULL
GROUP BY ALL
