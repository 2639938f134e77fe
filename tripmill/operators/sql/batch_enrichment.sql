-- The rows of "input" with zones (placeholders null), fractional duration, hour, and speed or NaN.
WITH named AS (
  SELECT LocationID, nullif(nullif(Zone, ''), 'N/A') AS Zone,
         nullif(nullif(Borough, ''), 'N/A') AS Borough
  FROM zones
)
SELECT input.*, pu.Zone AS PUZone, pu.Borough AS PUBorough, dz.Zone AS DOZone, dz.Borough AS DOBorough,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration_seconds,
       hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       CASE WHEN duration_seconds > 0 AND trip_distance IS NOT NULL
            THEN trip_distance / (duration_seconds / 3600) ELSE 'NaN'::DOUBLE END AS avg_speed_mph
FROM input
LEFT JOIN named pu ON pu.LocationID = PULocationID
LEFT JOIN named dz ON dz.LocationID = DOLocationID
