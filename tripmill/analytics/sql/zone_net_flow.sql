WITH clean AS {{clean_trips}}, daily AS (
  SELECT LocationID, flow_date,
         count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
  FROM (
    SELECT PULocationID AS LocationID, tpep_pickup_datetime::DATE AS flow_date, false AS arrives
    FROM clean
    UNION ALL SELECT DOLocationID, tpep_dropoff_datetime::DATE, true FROM clean
  )
  GROUP BY ALL
)
SELECT *, arrivals - departures AS net,
       sum(arrivals - departures) OVER (PARTITION BY LocationID ORDER BY flow_date)::BIGINT
         AS running_net
FROM daily
