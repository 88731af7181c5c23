-- The 21-metric seller scorecard, one table per metric group joined on seller.
, summary AS (
  SELECT seller_id, order_id, max(payment_sequential) AS payment_seq,
         max(payment_installments) AS installments,
         CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS order_value
  FROM enriched GROUP BY seller_id, order_id
), sales AS (
  SELECT seller_id, count(order_id) AS order_count,
         CAST(sum(order_value) AS DECIMAL(22,2)) AS sales_volume,
         CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value,
         CAST(sum(installments) AS DOUBLE) / count(*) AS avg_installments,
         max(installments) AS max_installments,
         CAST(sum(payment_seq) AS DOUBLE) / count(*) AS avg_payment_seq,
         max(payment_seq) AS max_payment_seq
  FROM summary GROUP BY seller_id
)
, pay_first AS (
  SELECT seller_id, payment_type, order_id, order_item_id, payment_sequential, review_id,
         count(*) OVER (PARTITION BY seller_id, payment_type) AS n,
         row_number() OVER (PARTITION BY seller_id, payment_type
                            ORDER BY order_id NULLS FIRST, order_item_id NULLS FIRST,
                                     payment_sequential NULLS FIRST, review_id NULLS FIRST) AS rn
  FROM enriched
), pay_top AS (
  SELECT seller_id, payment_type AS top_payment_type FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id
                                 ORDER BY n DESC, order_id NULLS FIRST, order_item_id NULLS FIRST,
                                          payment_sequential NULLS FIRST, review_id NULLS FIRST,
                                          payment_type NULLS FIRST) AS r
    FROM pay_first WHERE rn = 1) WHERE r = 1
), cat_first AS (
  SELECT seller_id, product_category_name, order_id, order_item_id, payment_sequential, review_id,
         count(*) OVER (PARTITION BY seller_id, product_category_name) AS n,
         row_number() OVER (PARTITION BY seller_id, product_category_name
                            ORDER BY order_id NULLS FIRST, order_item_id NULLS FIRST,
                                     payment_sequential NULLS FIRST, review_id NULLS FIRST) AS rn
  FROM enriched
), cat_top AS (
  SELECT seller_id, product_category_name AS top_category FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id
                                 ORDER BY n DESC, order_id NULLS FIRST, order_item_id NULLS FIRST,
                                          payment_sequential NULLS FIRST, review_id NULLS FIRST,
                                          product_category_name NULLS FIRST) AS r
    FROM cat_first WHERE rn = 1) WHERE r = 1
), row_metrics AS (
  SELECT seller_id,
         count(product_id) AS line_count,
         count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)
           AS distinct_products,
         CASE WHEN count(freight_value) = count(*)
              THEN CAST(sum(freight_value) AS DOUBLE) / count(freight_value) END AS avg_freight,
         CASE WHEN count(order_delivered_carrier_date) = count(*) THEN
           CAST(sum(date_diff('second', order_purchase_timestamp, order_delivered_carrier_date)) AS DOUBLE)
             / count(*) / 3600.0 END AS avg_dispatch_hours,
         CASE WHEN count(order_delivered_customer_date) = count(*) THEN
           CAST(sum(date_diff('second', order_purchase_timestamp, order_delivered_customer_date)) AS DOUBLE)
             / count(*) / 3600.0 END AS avg_delivery_hours,
         CASE WHEN count(review_response_hours) = count(*) THEN
           CAST(sum(date_diff('second', review_creation_date, review_answer_timestamp)) AS DOUBLE)
             / count(*) / 3600.0 END AS avg_review_response_hours,
         CASE WHEN count(cross_state) = count(*) THEN sum(cross_state) END AS cross_state_count,
         CASE WHEN count(is_late) = count(*) THEN sum(is_late) END AS late_count,
         coalesce(sum(is_dissatisfied), 0) AS dissatisfied_count,
         CAST(CASE WHEN count(freight_value) = count(*) THEN sum(freight_value) END AS DOUBLE)
           / NULLIF(CAST(CASE WHEN count(payment_value) = count(*) THEN sum(payment_value) END
                         AS DOUBLE), 0) AS freight_to_payment,
         CAST(sum(review_score) AS DOUBLE) / NULLIF(count(review_score), 0) AS avg_review_score,
         CAST(sum(coalesce(length(review_comment_message), 1)) AS DOUBLE) / count(*)
           AS avg_comment_length,
         CASE WHEN count(review_comment_message) = count(*)
              THEN sum(CASE WHEN length(review_comment_message) > 0 THEN 1 ELSE 0 END) END
           AS nonempty_comment_count
  FROM enriched GROUP BY seller_id
)
SELECT s.seller_id, s.order_count, s.sales_volume, s.avg_order_value, s.avg_installments,
       s.max_installments, s.avg_payment_seq, s.max_payment_seq, m.avg_freight,
       m.avg_dispatch_hours, p.top_payment_type, c.top_category,
       CAST(m.cross_state_count AS BIGINT) AS cross_state_count,
       CAST(m.late_count AS BIGINT) AS late_count,
       CAST(m.dissatisfied_count AS BIGINT) AS dissatisfied_count, m.freight_to_payment,
       m.avg_review_score, m.avg_comment_length,
       CAST(m.nonempty_comment_count AS BIGINT) AS nonempty_comment_count,
       m.avg_review_response_hours, m.avg_delivery_hours,
       m.avg_dispatch_hours / NULLIF(m.avg_delivery_hours, 0) AS dispatch_share
FROM sales s
LEFT JOIN row_metrics m ON s.seller_id IS NOT DISTINCT FROM m.seller_id
LEFT JOIN pay_top p ON s.seller_id IS NOT DISTINCT FROM p.seller_id
LEFT JOIN cat_top c ON s.seller_id IS NOT DISTINCT FROM c.seller_id
