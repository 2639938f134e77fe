SELECT bench_id, step_no, label,
       coalesce(printf('%.2f', keyed_value), 'N/A') AS keyed_text,
       coalesce(printf('%.2f', batch_value), 'N/A') AS batch_text,
       ratio AS keyed_over_batch,
       CASE WHEN keyed_value > 0 AND (step_no = 5 OR batch_value <> 0)
            THEN batch_value / keyed_value END AS batch_over_keyed
FROM {{run_comparison_job}}
JOIN (VALUES
  (1, 'timings_sec.ingest', '1. Ingest'),
  (2, 'timings_sec.cleanse', '2. Cleanse'),
  (3, 'timings_sec.transform_join_udf', '3. Transform+Join+UDF'),
  (4, 'timings_sec.export', '4. Export'),
  (5, 'total_sec', 'TOTAL')
) AS steps(step_no, metric, label) USING (metric)
