-- The rows of trips without null or NaN in a required column.
SELECT *
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND NOT isnan(trip_distance) AND NOT isnan(passenger_count)
