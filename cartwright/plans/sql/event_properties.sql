WITH entries AS (
    SELECT event_type, unnest(json_keys(props)) AS key, props FROM events WHERE json_valid(props) AND json_type(props) = 'OBJECT'
), typed AS (
    SELECT event_type, key, json_type(json_extract(props, '/' || replace(replace(key, '~', '~0'), '/', '~1'))) AS type FROM entries
    UNION ALL SELECT event_type, NULL, 'missing' FROM events WHERE props IS NULL
    UNION ALL SELECT event_type, NULL, 'invalid' FROM events WHERE props IS NOT NULL AND NOT (json_valid(props) AND json_type(props) = 'OBJECT')
)
SELECT event_type, key, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS value_type,
       count(*) AS events
FROM typed GROUP BY ALL
