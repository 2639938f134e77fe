-- The reports whose body is a JSON object, with their endpoint. DuckDB's parser also takes NaN,
-- Infinity and trailing commas, which JSON does not allow outside strings.
SELECT *, coalesce(if(json_type(body, '$.master') = 'VARCHAR', body ->> '$.master', NULL),
                   if(json_type(body, '$.address') = 'VARCHAR', body ->> '$.address', NULL)) AS endpoint
FROM (SELECT * REPLACE (if(json_valid(body), body, 'null') AS body) FROM run_reports)
WHERE json_type(body) = 'OBJECT' AND NOT regexp_matches(
  regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
)
