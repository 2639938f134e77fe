SELECT source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share,
       min(date_diff('month', tpep_pickup_datetime::DATE, file_month))::INTEGER AS months_late
FROM trips JOIN {{file_months}} USING (source_file)
GROUP BY source_file, pickup_month
