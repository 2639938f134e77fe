SELECT PULocationID, DOLocationID, count(*) AS estimated_trips,
       sum(count(*)) OVER ()::BIGINT AS total_trips
FROM {{valid_trips}}
GROUP BY PULocationID, DOLocationID
QUALIFY estimated_trips * 500 >= total_trips
