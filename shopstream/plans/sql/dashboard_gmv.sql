WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, h.user_id, d.sku_id, d.sku_num, d.split_total_amount,
         d.create_time, h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
)
SELECT DATE '2024-03-09' AS day,
       CAST(COALESCE(sum(split_total_amount), 0) AS DECIMAL(26,2)) AS gmv
FROM w
WHERE CAST(DATE '1970-01-01' + CAST(floor((t / 1000 + 28800) / 86400) AS INTEGER) AS DATE) = DATE '2024-03-09'
