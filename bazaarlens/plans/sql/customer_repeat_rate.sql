-- Buyers, repeat buyers (two or more distinct orders) and orders per buyer, per buyer state.
, per_buyer AS (
  SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS orders
  FROM shop_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL
  GROUP BY ALL
)
SELECT customer_state, count(*) AS buyer_count,
       count(*) FILTER (WHERE orders >= 2) AS repeat_buyer_count,
       sum(orders) AS order_count,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate,
       sum(orders) / count(*) AS orders_per_buyer
FROM per_buyer
GROUP BY customer_state
