WITH heads AS (
  SELECT id AS order_id, max(province_id) AS province_id FROM order_info GROUP BY id
), w AS (
  SELECT d.order_id, d.split_total_amount AS amount,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), p AS (
  SELECT order_id, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t FROM payment_info
), pw AS (
  SELECT p.t, w.amount FROM p JOIN w ON p.order_id = w.order_id AND w.t BETWEEN p.t - 900000 AND p.t + 5000
), parts AS (
  SELECT t, amount, unnest(['order_wide', 'product_order']) AS layer FROM w
  UNION ALL SELECT t, amount, unnest(['payment_wide', 'product_payment']) FROM pw
  UNION ALL SELECT t, round(amount, 0), 'province_order' FROM w
), days AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor((t / 1000 + 28800) / 86400) AS INTEGER) AS DATE) AS day, layer, amount
  FROM parts WHERE t IS NOT NULL
), wanted AS (
  SELECT DISTINCT day, unnest(['order_wide', 'payment_wide', 'product_order', 'product_payment', 'province_order']) AS layer
  FROM days
)
SELECT day, layer, CAST(COALESCE(sum(amount), 0) AS DECIMAL(36,2)) AS amount
FROM wanted LEFT JOIN days USING (day, layer) GROUP BY day, layer
