-- One document per review id with a non-blank comment and a score up to 5.
, commented AS (
  SELECT review_id, order_id, review_score, review_comment_message AS text FROM wide
  WHERE review_score <= 5 AND regexp_matches(review_comment_message, '\S'))
SELECT review_id AS doc_id, order_id, review_score, text FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY order_id, review_score, text)
         AS _rn FROM commented)
WHERE _rn = 1
