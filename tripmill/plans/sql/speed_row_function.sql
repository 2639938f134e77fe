WITH input AS (FROM trips)
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       duration_seconds, avg_speed_mph
FROM {{keyed_enrichment}}
