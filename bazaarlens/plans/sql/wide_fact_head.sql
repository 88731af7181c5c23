-- The first five wide rows in key order, nulls first.
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, order_item_id NULLS FIRST,
         payment_sequential NULLS FIRST, review_id NULLS FIRST, product_id NULLS FIRST,
         customer_id NULLS FIRST, seller_id NULLS FIRST) AS INTEGER) AS position
  FROM wide)
WHERE position <= 5
