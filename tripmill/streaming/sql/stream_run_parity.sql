WITH counted AS (
  SELECT *, CASE WHEN json_type(body, '$.row_counts.clean') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(body ->> '$.row_counts.clean' AS BIGINT) END AS clean
  FROM {{readable_reports}}
)
SELECT keyed.report_id AS keyed_report_id, batch.report_id AS batch_report_id, bench_id,
       keyed.clean AS keyed_clean, batch.clean AS batch_clean,
       CASE WHEN keyed.clean IS NULL OR batch.clean IS NULL THEN 'missing'
            WHEN keyed.clean = batch.clean THEN 'match' ELSE 'mismatch' END AS parity
FROM counted keyed JOIN counted batch USING (bench_id)
WHERE keyed.profile = 'keyed' AND batch.profile = 'batch'
  AND abs(epoch_us(keyed.written_at) - epoch_us(batch.written_at)) <= 86400000000
