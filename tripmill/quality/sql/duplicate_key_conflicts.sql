SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, count(*) AS copies,
       count(DISTINCT (tpep_dropoff_datetime, passenger_count, trip_distance, payment_type,
                       fare_amount, total_amount, tip_amount)) AS versions,
       count(DISTINCT source_file) AS file_count,
       count(DISTINCT trip_distance > 0 AND passenger_count > 0) = 2 AS survivor_matters
FROM {{complete_trips}}
GROUP BY ALL
HAVING versions > 1
