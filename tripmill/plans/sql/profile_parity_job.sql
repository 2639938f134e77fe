WITH counts AS (
  SELECT 'raw' AS stage, count(*) AS keyed_rows, count(*) AS batch_rows FROM trips
  UNION ALL
  SELECT 'clean', (SELECT count(*) FROM {{clean_trips}}), (SELECT count(*) FROM {{clean_by_file}})
  UNION ALL
  SELECT 'final', (SELECT count(*) FROM {{enriched_clean_trips}}),
         (SELECT count(*) FROM {{batch_clean_job}})
)
SELECT *, keyed_rows - batch_rows AS difference,
       CASE WHEN keyed_rows = batch_rows THEN 'match' ELSE 'mismatch' END AS parity
FROM counts
