-- Trailing-year freight over payments per seller, strict sums.
, ratios AS (
  SELECT seller_id,
         CAST(CASE WHEN count(freight_value) = count(*) THEN sum(freight_value) END AS DOUBLE)
           / NULLIF(CAST(CASE WHEN count(payment_value) = count(*) THEN sum(payment_value) END
                         AS DOUBLE), 0) AS freight_to_payment
  FROM wide
  WHERE order_purchase_timestamp > TIMESTAMP '2018-08-29 15:00:37' - INTERVAL 1 YEAR
  GROUP BY seller_id
)
SELECT seller_id, freight_to_payment, freight_to_payment > 1 AS freight_exceeds,
       1.0 - freight_to_payment AS seller_share
FROM ratios
