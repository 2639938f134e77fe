-- Each readable report with a map from dotted JSON path to number, for the metrics that it has.
WITH reports AS {{readable_reports}}, members AS (
  SELECT report_id, 'timings_sec.' || step.key AS metric, step.value AS member
  FROM reports, json_each(body, '$.timings_sec') AS step
  WHERE json_type(body, '$.timings_sec') = 'OBJECT'
  UNION ALL
  SELECT report_id, path, body -> ('$.' || path)
  FROM (
    SELECT report_id, body, unnest([
      'udf_sec', 'total_sec', 'row_counts.raw', 'row_counts.clean', 'row_counts.final',
      'resources.before.cpu_pct', 'resources.before.mem_rss_mb',
      'resources.after.cpu_pct', 'resources.after.mem_rss_mb'
    ]) AS path
    FROM reports
  )
), numbers AS (
  SELECT report_id, map_from_entries(list((metric, member::DOUBLE))) AS numbers
  FROM members
  WHERE json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  GROUP BY report_id
)
SELECT * FROM reports LEFT JOIN numbers USING (report_id)
