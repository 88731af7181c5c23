-- Share of sellers in each non-null company-size band.
, revenue AS (
  SELECT seller_id,
         CAST(CASE WHEN count(price) = count(*) THEN sum(price) END AS DECIMAL(22,2))
           AS annual_revenue
  FROM wide
  WHERE order_purchase_timestamp > TIMESTAMP '2018-08-29 15:00:37' - INTERVAL 1 YEAR
  GROUP BY seller_id
), banded AS (
  SELECT CASE WHEN annual_revenue <= 80999.99 THEN 1
              WHEN annual_revenue <= 359999.99 THEN 2
              WHEN annual_revenue <= 3599999.99 THEN 3
              WHEN annual_revenue IS NOT NULL THEN 4 END AS band_no
  FROM revenue
), summary AS (
  SELECT band_no,
         CASE band_no WHEN 1 THEN 'MEI - até 81k' WHEN 2 THEN 'ME - até 360k'
                      WHEN 3 THEN 'EPP - até 3.6kk' WHEN 4 THEN 'Acima' END AS band,
         count(*) AS seller_count
  FROM banded WHERE band_no IS NOT NULL GROUP BY band_no
)
SELECT band_no, band, seller_count,
       CAST(seller_count AS DOUBLE) / (SELECT sum(seller_count) FROM summary) AS seller_share
FROM summary
