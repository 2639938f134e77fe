WITH input AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         PULocationID, DOLocationID, payment_type, fare_amount, total_amount, tip_amount
  FROM trips
)
SELECT * FROM {{batch_enrichment}}
