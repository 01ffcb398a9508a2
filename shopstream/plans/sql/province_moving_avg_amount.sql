WITH heads AS (
  SELECT id AS order_id, max(province_id) AS province_id FROM order_info GROUP BY id
), w AS (
  SELECT d.order_id, d.split_total_amount, h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), ps AS (
  SELECT province_id, t - t % 10000 AS s, sum(CAST(round(split_total_amount, 0) AS DECIMAL(10,0))) AS order_amount
  FROM w WHERE t IS NOT NULL GROUP BY ALL
)
SELECT province_id, make_timestamptz(s * 1000) AS stt, CAST(order_amount AS DECIMAL(20,0)) AS order_amount,
       CAST(count(*) OVER x AS INTEGER) AS n, avg(CAST(order_amount AS DOUBLE)) OVER x AS avg3
FROM ps WINDOW x AS (PARTITION BY province_id ORDER BY s ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
