WITH clean AS {{clean_trips}}, waits AS (
  SELECT ended.DOLocationID,
         (epoch_us(begun.tpep_pickup_datetime) - epoch_us(ended.tpep_dropoff_datetime)) / 1e6 AS wait
  FROM clean ended ASOF LEFT JOIN clean begun
    ON ended.DOLocationID = begun.PULocationID
   AND ended.tpep_dropoff_datetime < begun.tpep_pickup_datetime
)
SELECT DOLocationID, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS matched_dropoffs,
       avg(wait) FILTER (wait <= 3600) AS mean_wait_seconds
FROM waits
GROUP BY ALL
