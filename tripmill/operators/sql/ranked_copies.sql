-- Complete rows in the canonical columns, numbered within their trip key. Number 1 survives.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount, tip_amount, source_file,
       row_number() OVER (
         PARTITION BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
         ORDER BY tpep_dropoff_datetime, passenger_count, trip_distance, payment_type NULLS FIRST,
                  fare_amount NULLS FIRST, total_amount NULLS FIRST, tip_amount NULLS FIRST,
                  source_file
       ) AS copy_no
FROM {{complete_trips}}
