WITH raw AS (
  SELECT source_file, count(*) AS raw_rows FROM trips GROUP BY ALL
), complete AS (
  SELECT source_file, count(*) AS kept FROM {{complete_trips}} GROUP BY ALL
), different AS (
  SELECT source_file, count(*) AS kept FROM (SELECT DISTINCT * FROM {{complete_trips}}) GROUP BY ALL
), clean AS (
  SELECT source_file, count(*) AS kept,
         count(*) FILTER (tpep_dropoff_datetime <= tpep_pickup_datetime) AS no_duration,
         count(*) FILTER (PULocationID NOT IN (SELECT LocationID FROM zones)
                       OR DOLocationID NOT IN (SELECT LocationID FROM zones)) AS unmatched
  FROM {{clean_by_file}}
  GROUP BY source_file
)
SELECT source_file, raw_rows,
       raw_rows - coalesce(complete.kept, 0) AS incomplete_rows,
       coalesce(complete.kept - different.kept, 0) AS repeated_rows,
       coalesce(different.kept, 0) - coalesce(clean.kept, 0) AS not_positive_rows,
       coalesce(clean.kept, 0) AS clean_rows,
       coalesce(no_duration, 0) AS no_duration_rows,
       coalesce(unmatched, 0) AS unmatched_rows
FROM raw
LEFT JOIN complete USING (source_file)
LEFT JOIN different USING (source_file)
LEFT JOIN clean USING (source_file)
