WITH valid AS {{valid_trips}}, counts AS (
  SELECT
    (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) AS by_file,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM valid)) AS by_content,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {{valid_canonical_trips}})) AS by_version,
    (SELECT count(DISTINCT (VendorID, tpep_pickup_datetime, PULocationID, DOLocationID)) FROM valid)
      AS by_key,
    (SELECT count(*) FROM {{clean_trips}}) AS clean
)
SELECT by_file AS batch_rows, by_file - by_content AS cross_file_repeats,
       by_content - by_version AS extra_column_variants, by_version - by_key AS key_conflicts,
       by_key - clean AS lost_to_bad_survivor, clean AS keyed_rows
FROM counts
