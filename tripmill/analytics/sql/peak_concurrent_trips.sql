WITH lasting AS (
  FROM {{clean_trips}} WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), levels AS (
  SELECT *, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way
  FROM (
    SELECT tpep_pickup_datetime AS instant, 1 AS change FROM lasting
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM lasting
  )
)
SELECT instant::DATE AS pickup_date, count(*) AS trip_count, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
