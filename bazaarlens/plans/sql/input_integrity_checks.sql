-- Key and reference violations of the raw tables; a null key counts as absent.
SELECT 'shop_orders' AS table_name, 'duplicate_key' AS "check",
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM shop_orders
        GROUP BY order_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'shop_orders', 'unknown_customer', count(*) FROM shop_orders o
  WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM customers
                                                       WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'repeated_row',
  (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) FROM order_items)
UNION ALL SELECT 'order_items', 'orphan_order', count(*) FROM order_items i
  WHERE i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM shop_orders
                                                 WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'unknown_product', count(*) FROM order_items i
  WHERE i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products
                                                     WHERE product_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'unknown_seller', count(*) FROM order_items i
  WHERE i.seller_id IS NULL OR i.seller_id NOT IN (SELECT seller_id FROM sellers
                                                   WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'order_payments', 'orphan_order', count(*) FROM order_payments p
  WHERE p.order_id IS NULL OR p.order_id NOT IN (SELECT order_id FROM shop_orders
                                                 WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_reviews', 'repeated_row',
  (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
   FROM order_reviews)
UNION ALL SELECT 'order_reviews', 'orphan_order', count(*) FROM order_reviews r
  WHERE r.order_id IS NULL OR r.order_id NOT IN (SELECT order_id FROM shop_orders
                                                 WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_reviews', 'shared_review_id', count(*) FROM order_reviews r
  WHERE r.review_id IN (SELECT review_id FROM order_reviews GROUP BY review_id
                        HAVING count(DISTINCT order_id) > 1)
UNION ALL SELECT 'customers', 'no_order', count(*) FROM customers c
  WHERE c.customer_id IS NULL OR c.customer_id NOT IN (SELECT customer_id FROM shop_orders
                                                       WHERE customer_id IS NOT NULL)
