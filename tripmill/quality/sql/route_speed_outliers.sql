WITH speeds AS (
  FROM {{enriched_clean_trips}} WHERE isfinite(avg_speed_mph)
), routes AS (
  SELECT PULocationID, DOLocationID,
         quantile_cont(avg_speed_mph, 0.25) AS q1_mph, quantile_cont(avg_speed_mph, 0.75) AS q3_mph
  FROM speeds
  GROUP BY ALL
  HAVING count(*) >= 10
)
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, avg_speed_mph, q1_mph, q3_mph,
       CASE WHEN avg_speed_mph < q1_mph - 1.5 * (q3_mph - q1_mph) THEN 'slow'
            WHEN avg_speed_mph > q3_mph + 1.5 * (q3_mph - q1_mph) THEN 'fast' END AS verdict
FROM speeds JOIN routes USING (PULocationID, DOLocationID)
WHERE verdict IS NOT NULL
