-- One review row per review id: commented first, then order id, dates and score, nulls first.
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_comment_message IS NULL,
         order_id NULLS FIRST, review_creation_date NULLS FIRST,
         review_answer_timestamp NULLS FIRST, review_score NULLS FIRST) AS _rn
  FROM order_reviews)
WHERE _rn = 1
