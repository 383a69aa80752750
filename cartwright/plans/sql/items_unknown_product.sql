-- Lines whose product id is set but unknown.
SELECT i.* FROM order_items i
WHERE i.order_item_product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id)
