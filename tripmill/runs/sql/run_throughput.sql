WITH figures AS (
  SELECT report_id, profile, numbers['row_counts.raw'] AS raw_rows,
         numbers['row_counts.clean'] AS clean_rows, numbers['row_counts.final'] AS final_rows,
         numbers['total_sec'] AS total_sec, numbers['udf_sec'] AS udf_sec,
         numbers['timings_sec.transform_join_udf'] AS transform_sec,
         numbers['resources.after.mem_rss_mb'] - numbers['resources.before.mem_rss_mb'] AS growth
  FROM {{report_numbers}}
)
SELECT report_id, profile,
       if(total_sec > 0, raw_rows / total_sec, NULL) AS rows_per_sec,
       if(raw_rows > 0, (raw_rows - clean_rows) / raw_rows, NULL) AS removed_share,
       if(final_rows > 0, 1000000 * udf_sec / final_rows, NULL) AS udf_micros_per_row,
       if(transform_sec > 0, udf_sec / transform_sec, NULL) AS udf_share,
       growth AS memory_growth_mb
FROM figures
