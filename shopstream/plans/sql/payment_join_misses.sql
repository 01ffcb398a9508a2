WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, h.user_id, d.sku_id, d.sku_num, d.split_total_amount,
         d.create_time, h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), p AS (
  SELECT id AS payment_id, order_id, create_time,
         epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS pt
  FROM payment_info
), pairs AS (
  SELECT p.payment_id, p.order_id, p.create_time, p.pt, w.t,
         CASE WHEN w.t >= p.pt - 900000 AND w.t <= p.pt + 5000 THEN 1 ELSE 0 END AS hit
  FROM p LEFT JOIN w ON p.order_id = w.order_id AND w.t IS NOT NULL AND p.pt IS NOT NULL
), per_key AS (
  SELECT order_id, create_time, max(hit) AS matched,
         arg_min(pt - t, abs(pt - t) * 2 - CASE WHEN pt - t > 0 THEN 1 ELSE 0 END) AS gap_ms
  FROM (SELECT DISTINCT order_id, create_time, pt, t, hit FROM pairs) GROUP BY ALL
)
SELECT p.payment_id, p.order_id, p.create_time, CAST(floor(k.gap_ms / 1000) AS BIGINT) AS gap_s
FROM p JOIN per_key k ON p.order_id = k.order_id AND p.create_time = k.create_time
WHERE COALESCE(k.matched, 0) = 0
