WITH runs AS (
  SELECT profile, endpoint, numbers['total_sec'] > 0 AND numbers['row_counts.raw'] > 0 AS measured,
         if(measured, numbers['total_sec'], NULL) AS seconds,
         if(measured, numbers['row_counts.raw'] / 1000000, NULL) AS millions
  FROM {{report_numbers}}
), fits AS (
  SELECT profile, endpoint, count(seconds) AS run_count,
         run_count >= 5 AND count(DISTINCT millions) > 1 AS can_fit,
         if(can_fit, regr_intercept(seconds, millions), NULL) AS fixed_seconds,
         if(can_fit, regr_slope(seconds, millions), NULL) AS seconds_per_million,
         if(can_fit AND count(DISTINCT seconds) > 1, corr(seconds, millions) ** 2, NULL) AS r_squared
  FROM runs
  GROUP BY profile, endpoint
)
SELECT * EXCLUDE can_fit FROM fits
