-- Reviews (one per order and review id), mean score and share of scores of 2 or
-- less, per band of delivery delay in calendar days after the estimated date.
, per_review AS (
  SELECT order_id, review_id, min(review_score) AS review_score
  FROM order_reviews
  WHERE order_id IS NOT NULL AND review_id IS NOT NULL
  GROUP BY order_id, review_id
), banded AS (
  SELECT o.order_id, r.review_score,
         date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                   CAST(o.order_delivered_customer_date AS DATE)) AS d
  FROM shop_orders o JOIN per_review r ON r.order_id = o.order_id
), labelled AS (
  SELECT *,
    CASE WHEN d IS NULL THEN 0 WHEN d <= -8 THEN 1 WHEN d <= -1 THEN 2 WHEN d = 0 THEN 3
         WHEN d <= 7 THEN 4 WHEN d <= 30 THEN 5 ELSE 6 END AS band_no
  FROM banded
)
SELECT band_no,
       CASE band_no WHEN 0 THEN 'not delivered' WHEN 1 THEN 'early by 8 days or more'
            WHEN 2 THEN 'early by 1 to 7 days' WHEN 3 THEN 'on the estimated day'
            WHEN 4 THEN 'late by 1 to 7 days' WHEN 5 THEN 'late by 8 to 30 days'
            ELSE 'late by more than 30 days' END AS delay_band,
       count(DISTINCT order_id) AS order_count,
       count(*) AS review_count,
       avg(review_score) AS mean_score,
       count(*) FILTER (WHERE review_score <= 2) / count(*) AS dissatisfied_share
FROM labelled
GROUP BY band_no
