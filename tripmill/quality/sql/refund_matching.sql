WITH totals AS (
  SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, false AS is_clean
  FROM {{valid_trips}}
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, true
  FROM {{clean_trips}}
)
SELECT VendorID, tpep_pickup_datetime, PULocationID, DOLocationID,
       max(total_amount) FILTER (total_amount > 0) AS charged, -min(total_amount) AS refunded,
       CASE WHEN charged IS NULL THEN 'orphan'
            WHEN abs(charged - refunded) < 0.005 THEN 'reversed'
            WHEN charged > refunded THEN 'partial' ELSE 'excess' END AS status,
       coalesce(sum(total_amount) FILTER (is_clean), 0) AS clean_total,
       CASE sign(clean_total) WHEN 1 THEN 'charge' WHEN -1 THEN 'refund' ELSE 'neither' END AS kept,
       coalesce(charged, 0) - refunded - clean_total AS adjustment
FROM totals
WHERE isfinite(total_amount)
GROUP BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
HAVING refunded > 0
