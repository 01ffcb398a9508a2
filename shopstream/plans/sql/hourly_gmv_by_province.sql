WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, h.user_id, d.sku_id, d.sku_num, d.split_total_amount,
         d.create_time, h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
)
SELECT province_id, make_timestamptz((t - t % 3600000) * 1000) AS hour_start,
       CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount,
       count(DISTINCT order_id) AS order_count, count(*) AS lines
FROM w WHERE t IS NOT NULL GROUP BY ALL
