-- Price summed over trailing-year wide rows per seller; null if a price is null.
SELECT seller_id,
       CAST(CASE WHEN count(price) = count(*) THEN sum(price) END AS DECIMAL(22,2))
         AS annual_revenue
FROM wide
WHERE order_purchase_timestamp > TIMESTAMP '2018-08-29 15:00:37' - INTERVAL 1 YEAR
GROUP BY seller_id
