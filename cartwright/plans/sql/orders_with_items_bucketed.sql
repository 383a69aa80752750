WITH lines AS (
    SELECT DISTINCT order_item_order_id AS order_id, order_item_id, order_item_product_id, order_item_quantity, order_item_subtotal FROM order_items
), lists AS (
    SELECT order_id, list({'order_item_id': order_item_id, 'order_item_product_id': order_item_product_id,
                           'order_item_quantity': order_item_quantity, 'order_item_subtotal': order_item_subtotal} ORDER BY order_item_id) AS items
    FROM lines GROUP BY order_id
)
SELECT order_id, order_date, order_customer_id, order_status, coalesce(items, []) AS items FROM shop_orders LEFT JOIN lists USING (order_id)
