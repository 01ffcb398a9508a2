WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY recv_time DESC) AS rn FROM cart_info) WHERE rn = 1
)
SELECT sku_id, count(*) AS carts, count(*) FILTER (WHERE NOT is_ordered) AS abandoned,
       CAST(COALESCE(sum(cart_price * sku_num) FILTER (WHERE NOT is_ordered), 0) AS DECIMAL(38,2)) AS abandoned_value,
       count(*) FILTER (WHERE NOT is_ordered) / count(*) AS abandon_rate
FROM c GROUP BY sku_id
