WITH judged AS (
  SELECT *, (trip_distance > 0 AND NOT isnan(trip_distance)) IS TRUE AS has_distance,
         (passenger_count > 0 AND NOT isnan(passenger_count)) IS TRUE AS has_passengers
  FROM trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), kept AS (
  FROM judged
  QUALIFY row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
    ORDER BY has_distance::INT + has_passengers::INT DESC, tpep_dropoff_datetime,
             passenger_count NULLS FIRST, trip_distance NULLS FIRST, payment_type NULLS FIRST,
             fare_amount NULLS FIRST, total_amount NULLS FIRST, tip_amount NULLS FIRST
  ) = 1
), donors AS (
  SELECT PULocationID, DOLocationID, count(*) AS donors,
         list_sort(list(passenger_count))[(count(*) + 1) // 2] AS passengers,
         list_sort(list(trip_distance))[(count(*) + 1) // 2] AS distance
  FROM kept
  WHERE has_distance AND has_passengers
  GROUP BY PULocationID, DOLocationID
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       if(has_passengers, passenger_count, passengers) AS passenger_count,
       if(has_distance, trip_distance, distance) AS trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount, tip_amount,
       CASE WHEN has_distance THEN 'passengers' WHEN has_passengers THEN 'distance'
            ELSE 'both' END AS faulty,
       coalesce(donors, 0) AS donor_count
FROM kept LEFT JOIN donors USING (PULocationID, DOLocationID)
WHERE NOT (has_distance AND has_passengers)
