SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       sum(trip_distance) AS total_distance
FROM {{clean_trips}}
GROUP BY ALL
