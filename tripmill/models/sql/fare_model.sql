-- Two simple regressions in a row: first on miles, then on the part of minutes that miles leave.
WITH used AS (
  SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
         trip_distance AS miles, duration_seconds / 60 AS minutes, fare_amount AS fare
  FROM {{enriched_clean_trips}}
  WHERE duration_seconds BETWEEN 60 AND 10800 AND trip_distance <= 100
    AND fare_amount > 0 AND fare_amount <= 500
), freed AS (
  SELECT *, minutes - miles * regr_slope(minutes, miles) OVER tariff AS raw_free_minutes,
         if(isfinite(raw_free_minutes), raw_free_minutes, 0) AS free_minutes
  FROM used WINDOW tariff AS (PARTITION BY VendorID, pickup_month)
), by_minute AS (
  SELECT *, CASE WHEN var_pop(free_minutes) OVER tariff > 1e-12 * var_pop(minutes) OVER tariff
                 THEN regr_slope(fare, free_minutes) OVER tariff END AS per_minute
  FROM freed WINDOW tariff AS (PARTITION BY VendorID, pickup_month)
), fitted AS (
  SELECT *, regr_slope(fare - per_minute * minutes, miles) OVER tariff AS per_mile,
         regr_intercept(fare - per_minute * minutes, miles) OVER tariff AS base_fare
  FROM by_minute WINDOW tariff AS (PARTITION BY VendorID, pickup_month)
)
SELECT VendorID, pickup_month, count(*) AS trip_count, base_fare, per_mile, per_minute,
       sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM fitted
GROUP BY ALL
HAVING count(*) >= 30
