WITH costs AS (
  SELECT *, numbers['total_sec'] / (numbers['row_counts.raw'] / 1000000) AS cost
  FROM {{report_numbers}}
  WHERE numbers['total_sec'] > 0 AND numbers['row_counts.raw'] > 0
)
SELECT report_id, profile, endpoint, cost, median(cost) OVER (
  PARTITION BY profile, endpoint ORDER BY written_at, report_id
  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
) AS baseline
FROM costs
QUALIFY cost > 2 * baseline
