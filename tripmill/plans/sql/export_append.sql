WITH trips AS {{delivered_trips}}
SELECT source_file, count(*) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       sum(trip_distance) AS total_distance
FROM {{valid_trips}}
GROUP BY ALL
