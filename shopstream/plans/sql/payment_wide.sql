WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, d.sku_id, d.split_total_amount, d.create_time,
         h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), p AS (
  SELECT *, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM payment_info
)
SELECT p.id AS payment_id, p.payment_type, p.create_time AS payment_create_time,
       w.detail_id, w.order_id, w.sku_id, w.split_total_amount,
       w.create_time AS order_create_time, w.province_id
FROM p JOIN w ON p.order_id = w.order_id
 AND w.t >= p.t - 900000 AND w.t <= p.t + 5000
