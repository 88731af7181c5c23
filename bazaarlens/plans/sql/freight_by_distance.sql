-- Freight and price of order lines per band of seller-to-buyer centroid distance.
-- Bands: 1 under 100 km, 2 under 500, 3 under 1000, 4 under 2000, 5 beyond; null unknown.
, centroids AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
         avg(geolocation_lng) AS lng
  FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
    AND geolocation_lng IS NOT NULL
  GROUP BY 1
), seller_at AS (
  SELECT s.seller_id, c.lat AS s_lat, c.lng AS s_lng
  FROM (SELECT seller_id, min(seller_zip_code_prefix) AS zip FROM sellers
        WHERE seller_id IS NOT NULL GROUP BY 1) s
  JOIN centroids c ON c.zip = s.zip
), buyer_at AS (
  SELECT b.customer_id, c.lat AS c_lat, c.lng AS c_lng
  FROM (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM customers
        WHERE customer_id IS NOT NULL GROUP BY 1) b
  JOIN centroids c ON c.zip = b.zip
), order_buyer AS (
  SELECT order_id, min(customer_id) AS customer_id FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY 1
), located AS (
  SELECT i.price, i.freight_value,
         pow(sin((radians(b.c_lat) - radians(s.s_lat)) / 2), 2)
           + cos(radians(s.s_lat)) * cos(radians(b.c_lat))
             * pow(sin((radians(b.c_lng) - radians(s.s_lng)) / 2), 2) AS h
  FROM order_items i
  LEFT JOIN order_buyer o ON o.order_id = i.order_id
  LEFT JOIN seller_at s ON s.seller_id = i.seller_id
  LEFT JOIN buyer_at b ON b.customer_id = o.customer_id
), lines AS (
  SELECT price, freight_value,
         2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS km
  FROM located
), banded AS (
  SELECT *, CASE WHEN km IS NULL THEN NULL WHEN km < 100 THEN 1 WHEN km < 500 THEN 2
                 WHEN km < 1000 THEN 3 WHEN km < 2000 THEN 4 ELSE 5 END AS band
  FROM lines
)
SELECT band,
       CASE band WHEN 1 THEN 0.0 WHEN 2 THEN 100.0 WHEN 3 THEN 500.0 WHEN 4 THEN 1000.0
                 WHEN 5 THEN 2000.0 END AS from_km,
       CASE band WHEN 1 THEN 100.0 WHEN 2 THEN 500.0 WHEN 3 THEN 1000.0 WHEN 4 THEN 2000.0
       END AS to_km,
       count(*) AS line_count, avg(km) AS mean_distance_km, sum(price) AS price_total,
       sum(freight_value) AS freight_total, avg(freight_value) AS mean_freight,
       CASE WHEN sum(price) <> 0 THEN CAST(sum(freight_value) AS DOUBLE) / sum(price) END
         AS freight_to_price
FROM banded
GROUP BY band
