WITH stages AS (
  SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count FROM trips
  UNION ALL SELECT 2, 'complete', count(*) FROM {{complete_trips}}
  UNION ALL SELECT 3, 'one_per_key', count(*) FROM {{ranked_copies}} WHERE copy_no = 1
  UNION ALL SELECT 4, 'positive', count(*) FROM {{clean_trips}}
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS removed_rows
FROM stages
