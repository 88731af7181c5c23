-- Share of orders whose distinct lines' prices total at most 50.00.
, lines AS (SELECT DISTINCT * FROM order_items),
totals AS (SELECT order_id, sum(price) AS total FROM lines GROUP BY order_id)
SELECT CAST(50.00 AS DECIMAL(12,2)) AS threshold, count(*) AS order_count,
       count_if(total <= 50.00) AS low_value_orders,
       CASE WHEN count(*) > 0 THEN count_if(total <= 50.00) / count(*) END AS low_value_share
FROM totals
