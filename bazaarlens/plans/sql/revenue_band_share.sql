-- Each band's share of total trailing-year revenue and its percentage label.
, revenue AS (
  SELECT seller_id,
         CAST(CASE WHEN count(price) = count(*) THEN sum(price) END AS DECIMAL(22,2))
           AS annual_revenue
  FROM wide
  WHERE order_purchase_timestamp > TIMESTAMP '2018-08-29 15:00:37' - INTERVAL 1 YEAR
  GROUP BY seller_id
), banded AS (
  SELECT *, CASE WHEN annual_revenue <= 80999.99 THEN 1
                 WHEN annual_revenue <= 359999.99 THEN 2
                 WHEN annual_revenue <= 3599999.99 THEN 3
                 WHEN annual_revenue IS NOT NULL THEN 4 END AS band_no
  FROM revenue
), summary AS (
  SELECT band_no,
         CASE band_no WHEN 1 THEN 'MEI - até 81k' WHEN 2 THEN 'ME - até 360k'
                      WHEN 3 THEN 'EPP - até 3.6kk' WHEN 4 THEN 'Acima' END AS band,
         count(*) AS seller_count,
         CAST(sum(annual_revenue) AS DECIMAL(22,2)) AS band_revenue
  FROM banded GROUP BY band_no
), shared AS (
  SELECT *, CAST(band_revenue AS DOUBLE)
              / NULLIF(CAST((SELECT sum(band_revenue) FROM summary) AS DOUBLE), 0)
              AS revenue_share
  FROM summary
)
SELECT *, CASE WHEN revenue_share IS NOT NULL
               THEN printf('%.1f%%', round(revenue_share * 100.0, 1)) END AS share_label
FROM shared
