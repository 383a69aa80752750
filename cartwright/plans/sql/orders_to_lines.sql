-- Every order as one '|'-joined line, nulls empty, date as UTC text.
SELECT concat_ws('|', coalesce(CAST(order_id AS VARCHAR), ''),
                 coalesce(strftime(timezone('UTC', order_date), '%Y-%m-%d %H:%M:%S'), ''),
                 coalesce(CAST(order_customer_id AS VARCHAR), ''), coalesce(order_status, '')) AS value
FROM shop_orders
