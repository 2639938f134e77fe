WITH gaps AS (
  SELECT PULocationID, tpep_pickup_datetime AS pickup,
         epoch_us(pickup) - lag(epoch_us(pickup)) OVER (PARTITION BY PULocationID ORDER BY pickup)
           AS gap
  FROM {{valid_trips}}
), periods AS (
  SELECT *, count(*) FILTER (gap > 900000000) OVER (PARTITION BY PULocationID ORDER BY pickup)
    AS period_no
  FROM gaps
)
SELECT PULocationID, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count
FROM periods
GROUP BY PULocationID, period_no
