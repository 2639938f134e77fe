-- The keyed cleansing.
SELECT * EXCLUDE (source_file, copy_no)
FROM {{ranked_copies}}
WHERE copy_no = 1 AND trip_distance > 0 AND passenger_count > 0
