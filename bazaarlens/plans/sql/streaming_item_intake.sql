-- The de-duplicated order lines.
SELECT DISTINCT * FROM order_items
