-- Hours from purchase to approval, carrier and customer, and lateness, per order.
SELECT order_id, order_status,
       date_diff('second', order_purchase_timestamp, order_approved_at) / 3600.0 AS approval_hours,
       date_diff('second', order_purchase_timestamp, order_delivered_carrier_date) / 3600.0
         AS dispatch_hours,
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 3600.0
         AS delivery_hours,
       CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS is_late
FROM shop_orders
