WITH input AS {{complete_trips}}, faulty AS (
  SELECT source_file, 'incomplete' AS fault FROM (FROM trips EXCEPT ALL FROM input)
  UNION ALL
  SELECT source_file, 'not_positive' FROM input WHERE trip_distance <= 0 OR passenger_count <= 0
  UNION ALL
  SELECT source_file, 'no_duration' FROM trips WHERE tpep_dropoff_datetime <= tpep_pickup_datetime
  UNION ALL
  SELECT source_file, 'too_fast' FROM {{keyed_enrichment}} WHERE avg_speed_mph > 100
  UNION ALL
  SELECT source_file, 'unmatched_location' FROM trips
  WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM zones)
     OR DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM zones)
  UNION ALL
  SELECT source_file, 'other_month' FROM trips JOIN {{prefixed_file_months}} USING (source_file)
  WHERE date_trunc('month', tpep_pickup_datetime) <> file_month
), checks AS (
  SELECT source_file, file_rows,
         unnest(['incomplete', 'not_positive', 'no_duration', 'too_fast', 'unmatched_location',
                 'other_month']) AS fault,
         unnest([0.10, 0.05, 0.02, 0.02, 0.02, 0.05])::DOUBLE AS max_share
  FROM (SELECT source_file, count(*) AS file_rows FROM trips GROUP BY ALL)
)
SELECT source_file, fault,
       if(fault = 'other_month' AND file_month IS NULL, NULL, count(faulty.fault)) AS faulty_rows,
       faulty_rows / file_rows AS share, max_share, share <= max_share AS passed
FROM checks JOIN {{prefixed_file_months}} USING (source_file)
LEFT JOIN faulty USING (source_file, fault)
GROUP BY source_file, fault, file_rows, file_month, max_share
