-- Sellers ranked by trailing-year revenue, with band and log revenue.
, revenue AS (
  SELECT seller_id,
         CAST(CASE WHEN count(price) = count(*) THEN sum(price) END AS DECIMAL(22,2))
           AS annual_revenue
  FROM wide
  WHERE order_purchase_timestamp > TIMESTAMP '2018-08-29 15:00:37' - INTERVAL 1 YEAR
  GROUP BY seller_id
)
SELECT seller_id, annual_revenue,
       row_number() OVER (ORDER BY annual_revenue DESC NULLS LAST, seller_id ASC NULLS LAST)
         AS revenue_rank,
       CASE WHEN annual_revenue <= 80999.99 THEN 1
            WHEN annual_revenue <= 359999.99 THEN 2
            WHEN annual_revenue <= 3599999.99 THEN 3
            WHEN annual_revenue IS NOT NULL THEN 4 END AS band_no,
       CASE WHEN annual_revenue <= 80999.99 THEN 'MEI - até 81k'
            WHEN annual_revenue <= 359999.99 THEN 'ME - até 360k'
            WHEN annual_revenue <= 3599999.99 THEN 'EPP - até 3.6kk'
            WHEN annual_revenue IS NOT NULL THEN 'Acima' END AS band,
       CASE WHEN annual_revenue > 0 THEN log10(CAST(annual_revenue AS DOUBLE)) END AS log_revenue
FROM revenue
