WITH winners AS {{winning_corrections}}
SELECT *, NULL::BIGINT AS correction_id
FROM {{clean_trips}} trip
WHERE NOT EXISTS (
  FROM winners
  WHERE winners.VendorID IS NOT DISTINCT FROM trip.VendorID
    AND winners.tpep_pickup_datetime = trip.tpep_pickup_datetime
    AND winners.PULocationID = trip.PULocationID AND winners.DOLocationID = trip.DOLocationID
)
UNION ALL
SELECT * EXCLUDE (issued_at, voided) FROM winners WHERE NOT voided
