WITH b AS (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
SELECT a.sku_id AS sku_a, c.sku_id AS sku_b, count(*) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.sku_id < c.sku_id
GROUP BY ALL HAVING count(*) >= 2
