WITH received AS (SELECT order_id, received_at, order_status, received_at::TIMESTAMP::DATE AS day FROM order_details),
last AS (SELECT order_id, day, max({'at': received_at, 'status': order_status}).status AS order_status FROM received GROUP BY ALL),
held AS (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY order_id ORDER BY day), (SELECT max(day) + 1 FROM received)) AS until FROM last
), days AS (SELECT unnest(generate_series((SELECT min(day) FROM received), (SELECT max(day) FROM received), INTERVAL 1 DAY))::DATE AS day)
SELECT days.day, order_status, count(*) AS orders FROM days JOIN held ON held.day <= days.day AND days.day < held.until GROUP BY ALL
