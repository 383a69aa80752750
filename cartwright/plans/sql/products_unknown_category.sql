-- Products whose category id is set but unknown.
SELECT p.* FROM products p
WHERE p.product_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.product_category_id)
