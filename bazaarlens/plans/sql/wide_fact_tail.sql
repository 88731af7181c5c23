-- The last five wide rows in key order, numbered forward.
, numbered AS (
  SELECT *, row_number() OVER (ORDER BY order_id NULLS FIRST, order_item_id NULLS FIRST,
         payment_sequential NULLS FIRST, review_id NULLS FIRST, product_id NULLS FIRST,
         customer_id NULLS FIRST, seller_id NULLS FIRST) AS _rn,
         count(*) OVER () AS _total
  FROM wide)
SELECT * EXCLUDE (_rn, _total), CAST(_rn - greatest(_total - 5, 0) AS INTEGER) AS position
FROM numbered WHERE _rn > _total - 5
