-- Orders, lateness and delivery hours per (seller state, buyer state) route.
, seller_states AS (
  SELECT seller_id, min(seller_state) AS seller_state
  FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id
), customer_states AS (
  SELECT customer_id, min(customer_state) AS customer_state
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id
), per_order AS (
  SELECT s.seller_state, c.customer_state, i.order_id,
         max(CAST(o.order_delivered_customer_date > o.order_estimated_delivery_date AS INTEGER))
           AS late,
         max(CAST(o.order_delivered_customer_date IS NOT NULL
                  AND o.order_estimated_delivery_date IS NOT NULL AS INTEGER)) AS known,
         avg(date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date)
             / 3600.0) AS hours
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN seller_states s ON s.seller_id = i.seller_id
  LEFT JOIN customer_states c ON c.customer_id = o.customer_id
  GROUP BY ALL
)
SELECT seller_state, customer_state, seller_state <> customer_state AS cross_state,
       count(*) AS order_count, count(hours) AS delivered_count,
       coalesce(sum(late), 0) AS late_count,
       CASE WHEN sum(known) > 0 THEN coalesce(sum(late), 0) / sum(known) END AS late_share,
       avg(hours) AS mean_delivery_hours
FROM per_order
GROUP BY seller_state, customer_state
