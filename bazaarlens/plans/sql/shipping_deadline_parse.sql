-- Raw shipping deadlines with their strict yyyy-MM-dd HH:mm:ss parse and a status.
, parsed AS (
  SELECT order_id, order_item_id, shipping_limit_date AS shipping_limit_raw,
         CASE WHEN regexp_full_match(shipping_limit_date,
                                     '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
              THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit
  FROM order_items)
SELECT *, CASE WHEN shipping_limit IS NOT NULL THEN 'ok'
               WHEN shipping_limit_raw IS NULL OR regexp_full_match(shipping_limit_raw, '\s*')
               THEN 'missing' ELSE 'bad' END AS parse_status
FROM parsed
