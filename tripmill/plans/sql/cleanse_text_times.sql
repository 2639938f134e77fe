WITH trips AS (FROM trips_text), texts AS (
  SELECT DISTINCT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS text FROM trips_text
), readable AS (
  SELECT text, make_timestamp(epoch_us(try_cast(
           trim(text) || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d) *$'), '', 'Z') AS TIMESTAMPTZ
         ))) AS instant
  FROM texts
  WHERE NOT starts_with(trim(text), '0000') AND regexp_full_match(
    text,
    ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)? *'
  )
)
SELECT clean.* REPLACE (
         pickup.instant AS tpep_pickup_datetime, dropoff.instant AS tpep_dropoff_datetime
       ),
       (epoch_us(dropoff.instant) - epoch_us(pickup.instant)) / 1e6 AS duration_seconds
FROM {{clean_by_file}} clean
LEFT JOIN readable pickup ON pickup.text = clean.tpep_pickup_datetime
LEFT JOIN readable dropoff ON dropoff.text = clean.tpep_dropoff_datetime
