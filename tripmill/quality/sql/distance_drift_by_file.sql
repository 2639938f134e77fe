WITH shares AS (
  SELECT VendorID, source_file, count(*) AS trip_count,
         avg((trip_distance <= 1)::INTEGER) AS a,
         avg((trip_distance > 1 AND trip_distance <= 2)::INTEGER) AS b,
         avg((trip_distance > 2 AND trip_distance <= 5)::INTEGER) AS c,
         avg((trip_distance > 5 AND trip_distance <= 10)::INTEGER) AS d,
         avg((trip_distance > 10)::INTEGER) AS e
  FROM {{valid_trips}}
  GROUP BY ALL
)
SELECT VendorID, source_file, trip_count, lag(source_file) OVER files AS previous_file,
       (abs(a - lag(a) OVER files) + abs(b - lag(b) OVER files) + abs(c - lag(c) OVER files)
        + abs(d - lag(d) OVER files) + abs(e - lag(e) OVER files)) / 2 AS drift
FROM shares
WINDOW files AS (PARTITION BY VendorID ORDER BY source_file)
