WITH latest AS (
  FROM {{report_numbers}}
  WHERE report_id IN (SELECT max(report_id) FROM run_reports GROUP BY bench_id, profile)
), pairs AS (
  SELECT bench_id, keyed.numbers AS keyed, batch.numbers AS batch, unnest([
    'timings_sec.ingest', 'timings_sec.cleanse', 'timings_sec.transform_join_udf',
    'timings_sec.export', 'total_sec', 'udf_sec', 'row_counts.raw', 'row_counts.clean',
    'row_counts.final', 'resources.before.cpu_pct', 'resources.before.mem_rss_mb',
    'resources.after.cpu_pct', 'resources.after.mem_rss_mb'
  ]) AS metric
  FROM latest keyed JOIN latest batch USING (bench_id)
  WHERE keyed.profile = 'keyed' AND batch.profile = 'batch'
)
SELECT bench_id, metric,
       coalesce(keyed[metric], if(metric = 'total_sec', 0, NULL)) AS keyed_value,
       coalesce(batch[metric], if(metric = 'total_sec', 0, NULL)) AS batch_value,
       CASE WHEN batch_value > 0 AND (
              metric = 'total_sec'
              OR keyed_value <> 0 AND (metric = 'udf_sec' OR metric ^@ 'timings_sec.')
            ) THEN keyed_value / batch_value END AS ratio,
       CASE WHEN metric ^@ 'row_counts.' THEN keyed_value - batch_value END AS difference,
       CASE WHEN NOT metric ^@ 'row_counts.' THEN NULL WHEN difference IS NULL THEN 'missing'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS parity
FROM pairs
