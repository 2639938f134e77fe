-- The month that each source file is named for; null for any other name.
SELECT DISTINCT source_file,
       CASE WHEN regexp_full_match(source_file, 'tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
            THEN (source_file[10:16] || '-01')::DATE END AS file_month
FROM trips
