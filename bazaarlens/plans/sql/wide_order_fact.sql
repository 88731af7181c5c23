-- The wide table joined literally: one left join, then five
-- full outer joins, each key column coalesced from both sides.
WITH x1 AS (
  SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value
  FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
), x2 AS (
  SELECT coalesce(x1.order_id, p.order_id) AS order_id, x1.* EXCLUDE (order_id),
         p.* EXCLUDE (order_id)
  FROM x1 FULL JOIN order_payments p ON x1.order_id = p.order_id
), x3 AS (
  SELECT coalesce(x2.order_id, r.order_id) AS order_id, x2.* EXCLUDE (order_id),
         r.* EXCLUDE (order_id)
  FROM x2 FULL JOIN order_reviews r ON x2.order_id = r.order_id
), x4 AS (
  SELECT coalesce(x3.product_id, pr.product_id) AS product_id, x3.* EXCLUDE (product_id),
         pr.* EXCLUDE (product_id)
  FROM x3 FULL JOIN products pr ON x3.product_id = pr.product_id
), x5 AS (
  SELECT coalesce(x4.customer_id, c.customer_id) AS customer_id, x4.* EXCLUDE (customer_id),
         c.* EXCLUDE (customer_id)
  FROM x4 FULL JOIN customers c ON x4.customer_id = c.customer_id
), x6 AS (
  SELECT coalesce(x5.seller_id, s.seller_id) AS seller_id, x5.* EXCLUDE (seller_id),
         s.* EXCLUDE (seller_id)
  FROM x5 FULL JOIN sellers s ON x5.seller_id = s.seller_id
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, order_item_id, product_id, seller_id,
       shipping_limit_date, price, freight_value, payment_sequential, payment_type,
       payment_installments, payment_value, review_id, review_score, review_comment_title,
       review_comment_message, review_creation_date, review_answer_timestamp,
       product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
       product_width_cm, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state, seller_zip_code_prefix, seller_city, seller_state
FROM x6
