-- Per purchase day: distinct orders, lines, revenue and freight of distinct lines of known orders.
, lines AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       count(DISTINCT l.order_id) AS order_count, count(*) AS line_count,
       CAST(sum(l.price) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(sum(l.freight_value) AS DECIMAL(22,2)) AS freight
FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
GROUP BY CAST(o.order_purchase_timestamp AS DATE)
