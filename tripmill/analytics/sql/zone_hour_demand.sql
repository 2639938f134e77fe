SELECT PULocationID, pickup_hour, PUZone, PUBorough, count(*) AS trip_count,
       sum(passenger_count) AS passengers, avg(trip_distance) AS mean_distance,
       avg(avg_speed_mph) AS mean_speed_mph
FROM {{enriched_clean_trips}}
GROUP BY ALL
