WITH months AS (
  SELECT month_no, printf('tripdata_2023-%02d.parquet', month_no) AS file_name
  FROM range(1, 13) AS numbers(month_no)
)
SELECT file_name,
       CASE WHEN count(source_file) = 0 THEN 'missing'
            WHEN month_no <= 3 THEN 'skipped' ELSE 'landed' END AS status,
       count(source_file) AS row_count
FROM months LEFT JOIN trips ON source_file = file_name
GROUP BY file_name, month_no
