WITH held AS (
  SELECT order_id, received_at, max(order_status) AS order_status FROM order_details GROUP BY order_id, received_at),
starts AS (
  SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY received_at) AS before FROM held)
SELECT order_id, order_status, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS valid_to
FROM starts WHERE order_status IS DISTINCT FROM before
