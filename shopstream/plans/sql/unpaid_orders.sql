WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, h.user_id, d.sku_id, d.sku_num, d.split_total_amount,
         d.create_time, h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), p AS (
  SELECT *, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS pt
  FROM payment_info
), paid AS (
  SELECT DISTINCT w.order_id FROM p JOIN w ON p.order_id = w.order_id
   AND w.t >= p.pt - 900000 AND w.t <= p.pt + 5000
)
SELECT order_id, max(user_id) AS user_id, min(create_time) AS create_time, count(*) AS line_ct,
       CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount
FROM w WHERE order_id NOT IN (SELECT order_id FROM paid)
GROUP BY order_id
