SELECT PUBorough, DOBorough, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY PUBorough) AS share,
       avg(trip_distance) AS mean_distance,
       avg(duration_seconds) FILTER (duration_seconds > 0) AS mean_duration_seconds
FROM {{enriched_clean_trips}}
GROUP BY PUBorough, DOBorough
