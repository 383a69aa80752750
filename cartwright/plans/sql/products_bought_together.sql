-- Pairs of products in at least 0.0001 of all orders, with how much more often than by chance.
WITH baskets AS (
  SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product_id
  FROM order_items WHERE order_item_order_id IS NOT NULL AND order_item_product_id IS NOT NULL
), held AS (SELECT product_id, count(*) AS held FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
), everything AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT product_a, product_b, orders, (orders * n) / (a.held * b.held) AS lift
FROM pairs JOIN held a ON product_a = a.product_id JOIN held b ON product_b = b.product_id, everything
WHERE orders / n >= 0.0001
