WITH stored AS (
  SELECT 'trips' AS table_name, * FROM (DESCRIBE trips)
  UNION ALL SELECT 'trips_legacy', * FROM (DESCRIBE trips_legacy)
  UNION ALL SELECT 'trips_text', * FROM (DESCRIBE trips_text)
), canonical AS (
  SELECT unnest(['VendorID', 'PULocationID', 'DOLocationID', 'payment_type']) AS column_name,
         'bigint' AS canonical_type
  UNION ALL SELECT unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime']), 'timestamp'
  UNION ALL SELECT
    unnest(['passenger_count', 'trip_distance', 'fare_amount', 'total_amount', 'tip_amount']), 'double'
), wanted AS (
  SELECT unnest(['trips', 'trips_legacy', 'trips_text']) AS table_name, * FROM canonical
)
SELECT wanted.*, stored.column_name AS stored_name,
       replace(replace(lower(column_type), 'integer', 'int'), 'varchar', 'string') AS stored_type,
       CASE WHEN stored_type IS NULL THEN 'missing'
            WHEN stored_type = canonical_type THEN 'same' ELSE 'convert' END AS status
FROM wanted
LEFT JOIN stored
  ON stored.table_name = wanted.table_name AND lower(stored.column_name) = lower(wanted.column_name)
