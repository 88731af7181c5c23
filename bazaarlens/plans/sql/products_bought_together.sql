-- Products with common buyers, against the number expected by chance.
, bought AS (
  SELECT DISTINCT c.customer_unique_id AS buyer, i.product_id
  FROM order_items i JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id)
), buyers AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_buyers
  FROM bought a JOIN bought b ON a.buyer = b.buyer AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, pair_buyers, x.n AS buyers_a, y.n AS buyers_b,
       pair_buyers::DOUBLE * (SELECT count(DISTINCT buyer) FROM bought) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
