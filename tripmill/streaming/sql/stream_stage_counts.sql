SELECT source_file, VendorID, count(*) FILTER (stage = 'raw') AS raw_rows,
       raw_rows - count(*) FILTER (stage = 'complete') AS incomplete_rows,
       count(*) FILTER (stage = 'complete') - count(*) FILTER (stage = 'valid') AS not_positive_rows,
       count(*) FILTER (stage = 'valid') AS valid_rows
FROM (
  SELECT *, 'raw' AS stage FROM trips
  UNION ALL SELECT *, 'complete' FROM {{complete_trips}}
  UNION ALL SELECT *, 'valid' FROM {{valid_trips}}
)
GROUP BY source_file, VendorID
