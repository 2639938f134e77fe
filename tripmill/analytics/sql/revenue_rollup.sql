SELECT (3 - bit_count(grouping(pickup_month, PUBorough, payment_type)))::INTEGER AS depth,
       pickup_month, PUBorough, payment_type, count(*) AS trip_count,
       round(coalesce(sum(fare_amount) FILTER (isfinite(fare_amount)), 0), 2) AS fare_sum,
       round(coalesce(sum(tip_amount) FILTER (isfinite(tip_amount)), 0), 2) AS tip_sum,
       round(coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0), 2) AS total_sum
FROM (
  SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM {{enriched_clean_trips}}
)
GROUP BY ROLLUP (pickup_month, PUBorough, payment_type)
HAVING count(*) > 0
