WITH views AS (SELECT DISTINCT user_id, ts FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL),
clicked AS (
    SELECT DISTINCT v.user_id, v.ts AS start, e.ts FROM views v JOIN events e
    ON e.user_id = v.user_id AND e.event_type = 'click' AND e.ts > v.ts AND e.ts <= v.ts + INTERVAL 24 HOURS
), bought AS (
    SELECT DISTINCT c.user_id FROM clicked c JOIN events e
    ON e.user_id = c.user_id AND e.event_type = 'purchase' AND e.ts > c.ts AND e.ts <= c.start + INTERVAL 24 HOURS
), counts AS (
    SELECT 1 AS step, 'view' AS event_type, (SELECT count(DISTINCT user_id) FROM views) AS users
    UNION ALL SELECT 2, 'click', (SELECT count(DISTINCT user_id) FROM clicked)
    UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM bought)
)
SELECT *, users / nullif(first_value(users) OVER (ORDER BY step), 0) AS share FROM counts
