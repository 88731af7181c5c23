-- Distinct reviews attributed to every distinct seller of their order.
, reviews AS (SELECT DISTINCT * FROM order_reviews),
order_sellers AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT s.seller_id, count(*) AS review_count, avg(r.review_score) AS avg_score,
       count_if(r.review_score <= 2) AS low_score_count
FROM reviews r JOIN order_sellers s ON s.order_id = r.order_id
GROUP BY s.seller_id
