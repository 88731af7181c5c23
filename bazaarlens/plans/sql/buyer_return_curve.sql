-- Product-limit estimate of the buyers who have come back by each day, by first score.
, placed AS (
    SELECT c.customer_unique_id AS buyer, o.order_id, o.order_purchase_timestamp AS bought_at,
           row_number() OVER w AS place, lead(o.order_purchase_timestamp) OVER w AS next_at
    FROM shop_orders o JOIN customers c USING (customer_id)
    WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id)
), waits AS (
    SELECT (SELECT min(review_score) FROM order_reviews r WHERE r.order_id = p.order_id) AS first_score,
           next_at IS NOT NULL AS came_back,
           epoch(coalesce(next_at, (SELECT max(order_purchase_timestamp) FROM shop_orders)) - bought_at)::BIGINT // 86400 AS wait
    FROM placed p WHERE place = 1
), days AS (
    SELECT first_score, unnest(range(max(wait) + 1)) AS day FROM waits GROUP BY first_score
), counted AS (
    SELECT d.first_score, d.day, count(*) AS at_risk, count(*) FILTER (w.wait = d.day AND came_back) AS returned
    FROM days d JOIN waits w ON w.first_score IS NOT DISTINCT FROM d.first_score AND w.wait >= d.day
    GROUP BY d.first_score, d.day
)
SELECT first_score, day::INTEGER AS day, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY first_score ORDER BY day) AS returned_share
FROM counted
