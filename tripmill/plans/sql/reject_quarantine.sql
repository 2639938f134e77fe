SELECT * EXCLUDE (copy_no), if(copy_no > 1, 'duplicate', 'not_positive') AS reason
FROM {{ranked_copies}}
WHERE copy_no > 1 OR trip_distance <= 0 OR passenger_count <= 0
UNION ALL BY NAME
SELECT * EXCLUDE (rate_code, store_and_fwd_flag, surcharge_amount, tolls_amount),
       'incomplete' AS reason
FROM (FROM trips EXCEPT ALL FROM {{complete_trips}})
