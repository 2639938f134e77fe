-- Complete rows with positive distance and passengers; repeats stay.
SELECT * FROM {{complete_trips}} WHERE trip_distance > 0 AND passenger_count > 0
