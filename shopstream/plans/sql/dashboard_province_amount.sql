WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.order_id, d.split_total_amount, h.province_id, p.name AS province_name,
         p.area_code AS province_area_code, p.iso_code AS province_iso_code,
         p.iso_3166_2 AS province_3166_2_code,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
  LEFT JOIN base_province p ON p.id = h.province_id
)
, pst AS (
  SELECT province_id, province_name, CAST(sum(CAST(round(split_total_amount, 0) AS DECIMAL(10,0))) AS DECIMAL(20,0)) AS order_amount,
         CAST(DATE '1970-01-01' + CAST(floor(((t - t % 10000) / 1000 + 28800) / 86400) AS INTEGER) AS DATE) AS dt
  FROM w WHERE t IS NOT NULL GROUP BY t - t % 10000, province_id, province_name, province_area_code, province_iso_code, province_3166_2_code
)
SELECT province_name, CAST(sum(order_amount) AS DECIMAL(30,0)) AS order_amount
FROM pst WHERE dt = DATE '2024-03-09' GROUP BY province_id, province_name
