-- The reviews exactly as stored.
SELECT * FROM order_reviews
