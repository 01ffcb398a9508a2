WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, h.user_id, d.sku_id, d.sku_num, d.split_total_amount,
         d.create_time, h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), g AS (
  SELECT t - t % 10000 AS s, CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount,
         count(DISTINCT order_id) AS orders, count(DISTINCT sku_id) AS skus
  FROM w WHERE t IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, s) AS INTEGER) AS rank,
       make_timestamptz(s * 1000) AS stt, make_timestamptz((s + 10000) * 1000) AS edt,
       amount, orders, skus
FROM g ORDER BY amount DESC, s LIMIT 10
