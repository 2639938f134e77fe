SELECT PUBorough, pickup_hour, count(*) AS trip_count, quantile_cont(avg_speed_mph, 0.1) AS p10_mph,
       quantile_cont(avg_speed_mph, 0.5) AS p50_mph, quantile_cont(avg_speed_mph, 0.9) AS p90_mph
FROM {{enriched_clean_trips}}
WHERE isfinite(avg_speed_mph)
GROUP BY ALL
