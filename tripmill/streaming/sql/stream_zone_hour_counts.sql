SELECT PULocationID, time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS window_start,
       count(*) AS trip_count, sum(passenger_count) AS passengers, sum(trip_distance) AS total_distance
FROM {{valid_trips}}
GROUP BY ALL
