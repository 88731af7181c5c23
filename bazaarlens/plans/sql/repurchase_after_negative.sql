-- Distinct orders a person placed with a seller after first answering a negative review of it.
, pair_rows AS (
  SELECT * FROM wide WHERE customer_unique_id IS NOT NULL AND seller_id IS NOT NULL),
negative AS (
  SELECT customer_unique_id, seller_id, min(review_answer_timestamp) AS first_negative_at
  FROM pair_rows WHERE review_score <= 2 AND review_answer_timestamp IS NOT NULL
  GROUP BY customer_unique_id, seller_id)
SELECT n.customer_unique_id, n.seller_id, n.first_negative_at,
       (SELECT count(DISTINCT p.order_id) FROM pair_rows p
        WHERE p.customer_unique_id = n.customer_unique_id AND p.seller_id = n.seller_id
          AND p.order_purchase_timestamp > n.first_negative_at) AS later_orders
FROM negative n
