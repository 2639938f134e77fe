SELECT PUBorough,
       time_bucket(INTERVAL 15 MINUTES, tpep_dropoff_datetime) - to_minutes(back) AS window_start,
       count(*) AS trip_count, sum(trip_distance) / (sum(duration_seconds) / 3600) AS speed_mph
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {{stream_clean_enrich}})
WHERE duration_seconds > 0
GROUP BY ALL
