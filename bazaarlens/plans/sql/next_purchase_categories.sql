-- What follows each product category in the same buyer's next order.
, sold AS (
    SELECT DISTINCT i.order_id, p.product_category_name AS category
    FROM order_items i LEFT JOIN products p USING (product_id)
), steps AS (
    SELECT * FROM (
        SELECT c.customer_unique_id AS buyer, o.order_id, lead(o.order_id) OVER w AS next_order_id,
               epoch(lead(o.order_purchase_timestamp) OVER w - o.order_purchase_timestamp) / 86400 AS days
        FROM shop_orders o JOIN customers c USING (customer_id)
        WHERE o.order_id IN (SELECT order_id FROM sold)
        WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id)
    ) WHERE next_order_id IS NOT NULL
), pairs AS (
    SELECT a.category, b.category AS next_category, count(*) AS step_count, count(DISTINCT buyer) AS buyer_count, avg(days) AS avg_days
    FROM steps s JOIN sold a ON a.order_id = s.order_id JOIN sold b ON b.order_id = s.next_order_id
    GROUP BY ALL
)
SELECT p.*, step_count / x.n AS next_share, step_count / x.n / (y.n / (SELECT count(*) FROM steps)) AS lift
FROM pairs p
JOIN (SELECT category, count(*) AS n FROM steps JOIN sold USING (order_id) GROUP BY category) x
  ON x.category IS NOT DISTINCT FROM p.category
JOIN (SELECT category, count(*) AS n FROM steps s JOIN sold b ON b.order_id = s.next_order_id GROUP BY category) y
  ON y.category IS NOT DISTINCT FROM p.next_category
