-- Per seller and order over enriched wide rows; nulls are groups of their own.
SELECT seller_id, order_id,
       max(payment_sequential) AS payment_seq,
       max(payment_installments) AS installments,
       count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)
         AS distinct_products,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS order_value,
       CAST(1 AS BIGINT) AS distinct_orders
FROM enriched
GROUP BY seller_id, order_id
