SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount, tip_amount,
       count(*) FILTER (job = 'keyed') AS keyed_copies, count(*) FILTER (job = 'batch') AS batch_copies
FROM (
  SELECT *, 'keyed' AS job FROM {{clean_trips}}
  UNION ALL BY NAME
  SELECT *, 'batch' AS job FROM {{clean_by_file}}
)
GROUP BY ALL
HAVING keyed_copies <> batch_copies
