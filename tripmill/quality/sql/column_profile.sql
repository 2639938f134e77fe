WITH numbers AS (
  SELECT source_file, VendorID::DOUBLE AS VendorID, passenger_count, trip_distance,
         PULocationID::DOUBLE AS PULocationID, DOLocationID::DOUBLE AS DOLocationID,
         payment_type::DOUBLE AS payment_type, fare_amount, total_amount, tip_amount
  FROM trips
), cells AS (
  SELECT *, CASE WHEN isfinite(cell) THEN cell END AS finite
  FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(finite) AS not_finite_count,
       count(*) FILTER (finite <= 0) AS not_positive_count, count(DISTINCT finite) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM cells
GROUP BY ALL
