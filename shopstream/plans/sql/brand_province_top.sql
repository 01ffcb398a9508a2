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
), b AS (
  SELECT w.province_id, CAST(DATE '1970-01-01' + CAST(floor((t / 1000 + 28800) / 86400) AS INTEGER) AS DATE) AS day,
         s.tm_id, CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS brand_amount
  FROM w LEFT JOIN sku_info s ON s.id = w.sku_id GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY province_id, day ORDER BY brand_amount DESC, tm_id ASC NULLS LAST) AS rn,
         sum(brand_amount) OVER (PARTITION BY province_id, day) AS total
  FROM b
)
SELECT province_id, day, tm_id, d.name AS tm_name, brand_amount,
       CASE WHEN total <> 0 THEN CAST(brand_amount AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r LEFT JOIN dims d ON d.table_name = 'base_trademark' AND d.id = r.tm_id
WHERE rn = 1
