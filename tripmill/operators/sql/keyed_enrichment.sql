-- The rows of "input" with zones, whole-second duration, hour, and speed or null.
SELECT input.*, pu.Zone AS PUZone, pu.Borough AS PUBorough, dz.Zone AS DOZone, dz.Borough AS DOBorough,
       date_diff('second', date_trunc('second', tpep_pickup_datetime),
                 date_trunc('second', tpep_dropoff_datetime)) AS duration_seconds,
       hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       CASE WHEN duration_seconds > 0 THEN trip_distance / (duration_seconds / 3600) END
         AS avg_speed_mph
FROM input
LEFT JOIN zones pu ON pu.LocationID = PULocationID
LEFT JOIN zones dz ON dz.LocationID = DOLocationID
