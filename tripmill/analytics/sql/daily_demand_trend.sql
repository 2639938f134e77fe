WITH daily AS (
  SELECT PUBorough, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count
  FROM {{enriched_clean_trips}}
  GROUP BY ALL
)
SELECT today.PUBorough, today.pickup_date, today.trip_count,
       sum(past.trip_count) FILTER (past.pickup_date > today.pickup_date - 7) / 7 AS mean_7_days,
       today.trip_count / sum(past.trip_count) FILTER (past.pickup_date = today.pickup_date - 7)
         AS week_ratio
FROM daily today JOIN daily past
  ON past.PUBorough IS NOT DISTINCT FROM today.PUBorough
 AND past.pickup_date BETWEEN today.pickup_date - 7 AND today.pickup_date
GROUP BY today.PUBorough, today.pickup_date, today.trip_count
