-- Within a vendor and route, the pickup time identifies a clean trip.
WITH RECURSIVE clean AS {{clean_trips}}, links AS (
  SELECT a.VendorID, a.PULocationID, a.DOLocationID,
         a.tpep_pickup_datetime AS pickup, b.tpep_pickup_datetime AS reached
  FROM clean a JOIN clean b
    ON a.VendorID IS NOT DISTINCT FROM b.VendorID
   AND a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID
   AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 30000000
   AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 30000000
), chains AS (
  FROM links
  UNION
  SELECT a.VendorID, a.PULocationID, a.DOLocationID, a.pickup, b.reached
  FROM chains a JOIN links b
    ON a.VendorID IS NOT DISTINCT FROM b.VendorID
   AND a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID AND a.reached = b.pickup
)
SELECT VendorID, pickup AS tpep_pickup_datetime, PULocationID, DOLocationID,
       min(reached) AS cluster_pickup, count(*) AS cluster_size
FROM chains
GROUP BY ALL
HAVING cluster_size > 1
