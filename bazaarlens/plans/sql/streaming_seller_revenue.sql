-- Per seller over distinct lines: lines, distinct orders, revenue and freight.
, lines AS (SELECT DISTINCT * FROM order_items)
SELECT seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight
FROM lines GROUP BY seller_id
