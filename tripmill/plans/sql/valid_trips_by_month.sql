SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS row_count,
       count(DISTINCT source_file) AS load_count, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup, sum(trip_distance) AS total_distance
FROM {{valid_trips}}
GROUP BY pickup_month
