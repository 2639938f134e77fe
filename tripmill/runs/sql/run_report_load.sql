SELECT report_id, unnest(map_keys(numbers)) AS metric, bench_id, profile, endpoint,
       unnest(map_values(numbers)) AS metric_value
FROM {{report_numbers}}
