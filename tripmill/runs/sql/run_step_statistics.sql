WITH metrics AS {{run_report_load}}, costs AS (
  SELECT timing.profile, timing.metric[13:] AS step,
         timing.metric_value / (raw.metric_value / 1000000) AS cost
  FROM metrics timing JOIN metrics raw USING (report_id)
  WHERE timing.metric ^@ 'timings_sec.' AND timing.metric_value > 0
    AND raw.metric = 'row_counts.raw' AND raw.metric_value > 0
)
SELECT profile, step, count(*) AS run_count, avg(cost) AS mean_cost,
       quantile_cont(cost, 0.5) AS median_cost, quantile_cont(cost, 0.95) AS p95_cost,
       max(cost) AS max_cost
FROM costs
GROUP BY ALL
