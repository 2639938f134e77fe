WITH split AS (
  SELECT line_no, line_text,
         [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
          FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
  FROM zone_lines
  WHERE line_no > (SELECT min(line_no) FROM zone_lines)
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
                 THEN try_cast(fields[1] AS BIGINT) END AS LocationID
  FROM split
)
SELECT line_no, LocationID, fields[2] AS Borough, fields[3] AS Zone,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN LocationID IS NULL THEN 'bad_id'
            WHEN count(*) OVER (PARTITION BY LocationID) > 1 THEN 'repeated_id'
            ELSE 'ok' END AS status
FROM parsed
