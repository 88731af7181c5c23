-- Buyers who return to a seller: their number, days to the second order, revenue after the first.
, bought AS (SELECT order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS t FROM shop_orders GROUP BY 1),
people AS (SELECT customer_id, min(customer_unique_id) AS buyer FROM customers GROUP BY 1),
visits AS (
  SELECT i.seller_id, p.buyer, i.order_id, b.t, sum(i.price) AS price,
         row_number() OVER (PARTITION BY i.seller_id, p.buyer ORDER BY b.t, i.order_id) AS visit
  FROM (SELECT DISTINCT * FROM order_items) i JOIN bought b ON b.order_id = i.order_id
  JOIN people p ON p.customer_id = b.customer_id
  GROUP BY i.seller_id, p.buyer, i.order_id, b.t
),
returns AS (
  SELECT seller_id, buyer, epoch(max(t) FILTER (WHERE visit = 2)) - epoch(max(t) FILTER (WHERE visit = 1)) AS seconds
  FROM visits GROUP BY 1, 2
)
SELECT v.seller_id, count(*) AS order_count, count(DISTINCT v.buyer) AS buyer_count,
       count(*) FILTER (WHERE visit = 2) AS repeat_buyers,
       count(*) FILTER (WHERE visit = 2) / count(DISTINCT v.buyer) AS repeat_share,
       CAST(sum(price) AS decimal(22,2)) AS revenue,
       CAST(coalesce(sum(price) FILTER (WHERE visit > 1), 0) AS decimal(22,2)) AS repeat_revenue,
       (SELECT avg(r.seconds) / 86400 FROM returns r WHERE r.seller_id = v.seller_id) AS avg_days_to_return
FROM visits v GROUP BY v.seller_id
