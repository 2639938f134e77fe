WITH edition AS {{zone_lookup_upsert}}
SELECT trips.*, pickup.Zone AS PUZone, pickup.Borough AS PUBorough,
       dropoff.Zone AS DOZone, dropoff.Borough AS DOBorough,
       pickup.Zone IS DISTINCT FROM old_pickup.Zone
         OR pickup.Borough IS DISTINCT FROM old_pickup.Borough
         OR dropoff.Zone IS DISTINCT FROM old_dropoff.Zone
         OR dropoff.Borough IS DISTINCT FROM old_dropoff.Borough AS relabelled
FROM {{clean_trips}} AS trips
LEFT JOIN edition AS pickup ON pickup.LocationID = PULocationID
LEFT JOIN edition AS dropoff ON dropoff.LocationID = DOLocationID
LEFT JOIN zones AS old_pickup ON old_pickup.LocationID = PULocationID
LEFT JOIN zones AS old_dropoff ON old_dropoff.LocationID = DOLocationID
