WITH known AS (
    SELECT *, max(ts) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), counted AS (
    SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
    FROM known
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events
FROM counted GROUP BY user_id, visit
