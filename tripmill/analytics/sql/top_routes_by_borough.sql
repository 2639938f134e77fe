SELECT PUBorough,
       row_number() OVER (
         PARTITION BY PUBorough ORDER BY count(*) DESC, PULocationID, DOLocationID
       )::INTEGER AS route_rank,
       PULocationID, DOLocationID, PUZone, DOZone, count(*) AS trip_count
FROM {{enriched_clean_trips}}
GROUP BY PUBorough, PULocationID, DOLocationID, PUZone, DOZone
QUALIFY route_rank <= 10
