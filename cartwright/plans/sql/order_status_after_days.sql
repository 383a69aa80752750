WITH known AS (
    SELECT o.order_id, max({'at': d.received_at, 'status': d.order_status}) AS last
    FROM shop_orders o JOIN order_details d ON d.order_id = o.order_id AND d.received_at <= o.order_date + INTERVAL 168 HOURS
    GROUP BY o.order_id
)
SELECT o.order_id, o.order_date, k.last.status AS status_then, k.last.at AS known_since
FROM shop_orders o LEFT JOIN known k ON k.order_id = o.order_id
