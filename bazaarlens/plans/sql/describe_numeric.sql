-- Count, mean, sample deviation, extremes and interpolated quartiles per numeric column
-- of the de-duplicated wide table.
, dedup AS (SELECT DISTINCT * FROM wide),
numbers AS (
  UNPIVOT (SELECT CAST(COLUMNS(lambda c: c IN ('order_item_id', 'price', 'freight_value',
                  'payment_sequential', 'payment_installments', 'payment_value', 'review_score',
                  'product_name_lenght', 'product_description_lenght', 'product_photos_qty',
                  'product_weight_g', 'product_length_cm', 'product_height_cm',
                  'product_width_cm', 'customer_zip_code_prefix', 'seller_zip_code_prefix'))
                  AS DOUBLE) FROM dedup)
  ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM numbers GROUP BY column_name
