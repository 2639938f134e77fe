SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount, tip_amount, source_file
FROM trips
WHERE year(tpep_pickup_datetime) = 2023 AND month(tpep_pickup_datetime) IN (1, 2, 3)
