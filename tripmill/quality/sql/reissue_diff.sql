WITH old_edition AS (
  FROM trips WHERE source_file IN (SELECT source_file FROM trips_reissued)
), sides AS (
  SELECT *, 'old' AS side FROM old_edition
  UNION ALL SELECT *, 'new' FROM trips_reissued
  UNION ALL SELECT *, 'surplus' FROM (FROM old_edition EXCEPT ALL FROM trips_reissued)
  UNION ALL SELECT *, 'surplus' FROM (FROM trips_reissued EXCEPT ALL FROM old_edition)
)
SELECT source_file, VendorID, tpep_pickup_datetime, PULocationID, DOLocationID,
       count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
         AS status
FROM sides
GROUP BY source_file, VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
HAVING bool_or(side = 'surplus')
