WITH edition AS (
  FROM {{zone_csv_load}}
  WHERE LocationID IS NOT NULL
  QUALIFY line_no = max(line_no) OVER (PARTITION BY LocationID)
), merged AS (
  SELECT edition.LocationID, edition.Borough, edition.Zone,
         CASE WHEN zones.LocationID IS NULL THEN 'added'
              WHEN zones.Borough IS DISTINCT FROM edition.Borough
                OR zones.Zone IS DISTINCT FROM edition.Zone THEN 'changed'
              ELSE 'same' END AS status
  FROM edition LEFT JOIN zones ON zones.LocationID = edition.LocationID
  UNION ALL
  SELECT LocationID, Borough, Zone, 'kept' FROM zones ANTI JOIN edition USING (LocationID)
)
SELECT *, (
  SELECT count(*) FROM trips
  WHERE status IN ('added', 'changed') AND LocationID IN (PULocationID, DOLocationID)
) AS affected_trips
FROM merged
