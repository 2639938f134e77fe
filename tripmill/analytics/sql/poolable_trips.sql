WITH partnered AS (
  SELECT PULocationID, count(*) OVER (
    PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime
    RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
  ) - 1 AS partners
  FROM {{clean_trips}}
)
SELECT PULocationID, count(*) AS trip_count, (sum(partners) // 2)::BIGINT AS pair_count,
       count(*) FILTER (partners > 0) AS poolable_count,
       poolable_count / trip_count AS poolable_share
FROM partnered
GROUP BY PULocationID
