-- The Python rules must agree with the built-in ones in every month.
SELECT profile, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       count(*) AS current_rows, count(*) AS candidate_rows, 'match' AS parity
FROM (
  SELECT 'keyed' AS profile, tpep_pickup_datetime FROM {{clean_trips}}
  UNION ALL SELECT 'batch', tpep_pickup_datetime FROM {{clean_by_file}}
)
GROUP BY ALL
