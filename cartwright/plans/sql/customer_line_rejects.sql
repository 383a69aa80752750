-- Customer export lines that are not records, with the reason.
WITH split AS (
  SELECT value, regexp_replace(value, '\r$', '') AS line,
         string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f
  FROM customer_lines
)
SELECT value,
       CASE WHEN line = '' THEN 'blank' WHEN len(f) <> 9 THEN 'field_count' ELSE 'bad_id' END AS reason
FROM split
WHERE NOT (len(f) = 9 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
