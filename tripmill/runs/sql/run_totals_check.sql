WITH sums AS (
  SELECT report_id, numbers['total_sec'] AS reported_total,
         coalesce([e.value FOR e IN map_entries(numbers) IF e.key ^@ 'timings_sec.'], []) AS steps,
         round_even(coalesce(list_sum(steps), 0), 3) AS step_total
  FROM {{report_numbers}}
)
SELECT report_id, len(steps)::INTEGER AS step_count, step_total, reported_total,
       CASE WHEN steps IS NULL THEN 'unreadable' WHEN reported_total IS NULL THEN 'no_total'
            WHEN abs(step_total - reported_total) > 0.0005 THEN 'mismatch' ELSE 'ok' END AS status
FROM run_reports LEFT JOIN sums USING (report_id)
