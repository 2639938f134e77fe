-- Each trip key's latest usable correction.
WITH usable AS (
  SELECT * FROM trip_corrections WHERE voided
  UNION ALL
  (WITH trips AS (FROM trip_corrections WHERE voided IS NOT TRUE) SELECT * FROM {{valid_trips}})
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount, tip_amount,
       correction_id, issued_at, voided IS TRUE AS voided
FROM usable
QUALIFY row_number() OVER (
  PARTITION BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
  ORDER BY issued_at DESC, correction_id DESC
) = 1
