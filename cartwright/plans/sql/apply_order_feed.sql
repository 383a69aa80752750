-- Orders with the status of their latest delivery, and the orders that only the feed has.
WITH parsed AS (
  SELECT *, timezone('UTC', CASE
           WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
             THEN try_strptime(order_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
           WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(order_date, '%Y-%m-%dT%H:%M:%SZ')
           WHEN regexp_full_match(order_date, '\d{1,15}') THEN make_timestamp(CAST(order_date AS BIGINT) * 1000)
         END) AS ts
  FROM order_details
), latest AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC NULLS LAST,
    order_status DESC NULLS LAST, ts DESC NULLS LAST, order_customer_id DESC NULLS LAST) = 1
)
SELECT o.order_id, o.order_date, o.order_customer_id, CASE WHEN l.order_id IS NULL THEN o.order_status ELSE l.order_status END AS order_status
FROM shop_orders o LEFT JOIN latest l ON o.order_id = l.order_id
UNION ALL
SELECT order_id, ts, order_customer_id, order_status FROM latest WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
