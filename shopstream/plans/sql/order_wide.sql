WITH heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
)
SELECT d.id AS detail_id, d.order_id, h.user_id, d.sku_id, d.sku_num, d.split_total_amount,
       d.create_time, h.province_id, p.name AS province_name, p.area_code AS province_area_code,
       p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2_code
FROM order_detail d
JOIN heads h ON d.order_id = h.order_id
LEFT JOIN base_province p ON p.id = h.province_id
