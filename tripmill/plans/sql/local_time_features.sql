-- The zone's clocks move by one hour. An hour is repeated if the instant an hour earlier shows
-- the same wall-clock time, and then that earlier instant counts.
WITH wall_clocks AS (
  SELECT DISTINCT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS wall_clock
  FROM {{ingest_mixed_types}}
), instants AS (
  SELECT wall_clock, timezone('America/New_York', wall_clock) AS later,
         CASE WHEN timezone('America/New_York', later - INTERVAL 1 HOUR) = wall_clock
              THEN later - INTERVAL 1 HOUR ELSE later END AS instant
  FROM wall_clocks
)
SELECT VendorID, PULocationID, DOLocationID,
       timezone('UTC', pickup.instant) AS pickup_utc, timezone('UTC', dropoff.instant) AS dropoff_utc,
       date_diff('second', date_trunc('second', pickup_utc), date_trunc('second', dropoff_utc))
         AS duration_seconds,
       hour(timezone('America/New_York', pickup.instant))::INTEGER AS pickup_hour
FROM {{ingest_mixed_types}}
LEFT JOIN instants pickup ON pickup.wall_clock = tpep_pickup_datetime
LEFT JOIN instants dropoff ON dropoff.wall_clock = tpep_dropoff_datetime
