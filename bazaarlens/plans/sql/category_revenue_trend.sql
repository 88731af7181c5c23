-- Item revenue, freight, lines and orders per purchase month and product category.
, bought AS (
  SELECT order_id, min(order_purchase_timestamp) AS order_purchase_timestamp
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
), product_categories AS (
  SELECT product_id, min(product_category_name) AS product_category_name
  FROM products WHERE product_id IS NOT NULL GROUP BY product_id
), english AS (
  SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
  FROM category_names WHERE product_category_name IS NOT NULL GROUP BY product_category_name
), totals AS (
  SELECT strftime(b.order_purchase_timestamp, '%Y-%m') AS month, p.product_category_name,
         e.product_category_name_english,
         count(DISTINCT i.order_id) AS order_count, count(*) AS line_count,
         count(i.price) AS priced, sum(i.price) AS item_revenue,
         sum(i.freight_value) AS freight_value
  FROM order_items i
  JOIN bought b ON b.order_id = i.order_id
  LEFT JOIN product_categories p ON p.product_id = i.product_id
  LEFT JOIN english e ON e.product_category_name = p.product_category_name
  GROUP BY ALL
)
SELECT month, product_category_name, product_category_name_english, order_count, line_count,
       item_revenue, freight_value,
       CASE WHEN priced > 0 THEN CAST(item_revenue AS DOUBLE) / priced END AS avg_item_price,
       CASE WHEN sum(item_revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(item_revenue AS DOUBLE) / sum(item_revenue) OVER (PARTITION BY month)
       END AS revenue_share
FROM totals
