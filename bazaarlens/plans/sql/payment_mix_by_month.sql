-- Orders, payments and value per purchase month, payment type and instalment band.
, bought AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM shop_orders GROUP BY 1),
mix AS (
  SELECT CAST(date_trunc('month', b.t) AS date) AS month, p.payment_type,
         CASE WHEN payment_installments <= 1 THEN '1' WHEN payment_installments <= 3 THEN '2-3'
              WHEN payment_installments <= 6 THEN '4-6' WHEN payment_installments <= 12 THEN '7-12'
              ELSE '13+' END AS installment_band,
         count(DISTINCT p.order_id) AS order_count, count(*) AS payment_count,
         CAST(sum(p.payment_value) AS decimal(22,2)) AS payment_value
  FROM order_payments p JOIN bought b ON b.order_id = p.order_id
  GROUP BY ALL
)
SELECT *, CAST(payment_value AS double) / nullif(sum(CAST(payment_value AS double)) OVER (PARTITION BY month), 0) AS value_share
FROM mix
