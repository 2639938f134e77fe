-- Current and legacy trips in the canonical columns and source_file.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, try_cast(trunc(payment_type) AS BIGINT) AS payment_type,
       fare_amount, total_amount, tip_amount, source_file
FROM {{ingest_all_columns}}
