-- Files arrive one by one in the order of their names; the allowed delay is three days.
WITH months AS (
  SELECT source_file, last_day(tpep_pickup_datetime::DATE) AS month_end, count(*) AS trips
  FROM {{valid_trips}}
  GROUP BY ALL
), main_months AS (
  FROM months QUALIFY trips >= 10 AND 2 * trips > sum(trips) OVER (PARTITION BY source_file)
), valid AS (
  SELECT *, tpep_pickup_datetime::DATE > coalesce(last_day(file_month), month_end) + 1 AS is_future
  FROM {{valid_trips}} JOIN {{prefixed_file_months}} USING (source_file)
  LEFT JOIN main_months USING (source_file)
), fronts AS (
  SELECT source_file, time_bucket(
    INTERVAL 1 HOUR, max(tpep_pickup_datetime) FILTER (NOT is_future) - INTERVAL 3 DAYS
  ) AS front
  FROM valid
  GROUP BY source_file
), cutoffs AS (
  SELECT source_file, max(front) OVER () AS final_cutoff, max(front) OVER (
    ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS cutoff
  FROM fronts
), judged AS (
  SELECT PULocationID, time_bucket(INTERVAL 1 HOUR, tpep_pickup_datetime) AS window_start,
         (window_start < final_cutoff) IS TRUE AS closed,
         CASE WHEN is_future THEN 'future' WHEN tpep_pickup_datetime < cutoff THEN 'late'
              ELSE 'counted' END AS fate
  FROM valid JOIN cutoffs USING (source_file)
)
SELECT PULocationID, window_start, count(*) FILTER (fate = 'counted') AS trip_count,
       count(*) FILTER (fate = 'late') AS late_trips,
       count(*) FILTER (fate = 'future') AS future_trips, closed
FROM judged
GROUP BY ALL
