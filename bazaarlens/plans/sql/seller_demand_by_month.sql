-- Orders, units and revenue per seller in every month from its first sale to the last month of any sale.
, bought AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM shop_orders GROUP BY 1),
sales AS (
  SELECT i.seller_id, i.order_id, i.price, CAST(date_trunc('month', b.t) AS date) AS month
  FROM (SELECT DISTINCT * FROM order_items) i JOIN bought b ON b.order_id = i.order_id
),
months AS (
  SELECT seller_id, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM sales), INTERVAL 1 MONTH)) AS date) AS month
  FROM sales GROUP BY seller_id
)
SELECT m.seller_id, m.month, count(DISTINCT s.order_id) AS order_count, count(s.order_id) AS units,
       CAST(coalesce(sum(s.price), 0) AS decimal(22,2)) AS revenue
FROM months m LEFT JOIN sales s ON s.seller_id = m.seller_id AND s.month = m.month
GROUP BY 1, 2
