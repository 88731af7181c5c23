-- One alert per order delivered after its estimated date.
SELECT DISTINCT order_id, customer_id, order_estimated_delivery_date,
       order_delivered_customer_date,
       epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400.0
         AS days_late
FROM shop_orders
WHERE order_delivered_customer_date > order_estimated_delivery_date
