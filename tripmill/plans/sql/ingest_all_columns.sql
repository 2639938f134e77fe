SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trips_legacy
