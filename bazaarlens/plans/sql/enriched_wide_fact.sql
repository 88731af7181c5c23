-- Wide rows with null payment sequence and instalments as 0, durations in hours
-- and the lateness, dissatisfaction and cross-state flags.
SELECT * REPLACE (coalesce(payment_sequential, 0) AS payment_sequential,
                  coalesce(payment_installments, 0) AS payment_installments),
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 3600.0
         AS delivery_hours,
       date_diff('second', order_purchase_timestamp, order_delivered_carrier_date) / 3600.0
         AS dispatch_hours,
       date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0
         AS review_response_hours,
       CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS is_late,
       CAST(review_score <= 2 AS INTEGER) AS is_dissatisfied,
       CAST(seller_state <> customer_state AS INTEGER) AS cross_state
FROM wide
