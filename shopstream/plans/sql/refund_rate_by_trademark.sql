WITH dims AS (
  SELECT table_name, id, name FROM (
    SELECT table_name, CAST(id_text AS BIGINT) AS id, op,
           CASE table_name WHEN 'spu_info' THEN after['spu_name'] WHEN 'base_trademark' THEN after['tm_name']
                           WHEN 'base_category3' THEN after['name'] END AS name,
           row_number() OVER (PARTITION BY table_name, CAST(id_text AS BIGINT) ORDER BY seq DESC) AS rn
    FROM (SELECT *, CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id_text
          FROM dim_changes WHERE op IN ('insert', 'update', 'delete'))
    WHERE regexp_full_match(id_text, '-?[0-9]+'))
  WHERE rn = 1 AND op <> 'delete'
), heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, h.user_id, d.sku_id, d.sku_num, d.split_total_amount,
         d.create_time, h.province_id,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), r AS (
  SELECT sku_id, split_total_amount AS o, CAST(0 AS DECIMAL(16,2)) AS rf FROM w
  UNION ALL SELECT sku_id, 0, COALESCE(refund_amount, 0) FROM refund_info
), g AS (
  SELECT s.tm_id, CAST(sum(o) AS DECIMAL(26,2)) AS ordered, CAST(sum(rf) AS DECIMAL(26,2)) AS refunded
  FROM r LEFT JOIN sku_info s ON s.id = r.sku_id GROUP BY s.tm_id
)
SELECT g.tm_id, d.name AS tm_name, ordered, refunded,
       CASE WHEN ordered <> 0 THEN CAST(refunded AS DOUBLE) / CAST(ordered AS DOUBLE) END AS refund_rate
FROM g LEFT JOIN dims d ON d.table_name = 'base_trademark' AND d.id = g.tm_id
