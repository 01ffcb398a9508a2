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
), l AS (
  SELECT w.split_total_amount AS amt, s.id IS NULL AS no_sku,
         s.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.table_name = 'spu_info' AND d.id = s.spu_id) AS no_spu,
         s.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.table_name = 'base_trademark' AND d.id = s.tm_id) AS no_tm,
         s.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.table_name = 'base_category3' AND d.id = s.category3_id) AS no_cat
  FROM w LEFT JOIN sku_info s ON s.id = w.sku_id
)
SELECT 'sku' AS miss_kind, count(*) FILTER (WHERE no_sku) AS lines, CAST(COALESCE(sum(amt) FILTER (WHERE no_sku), 0) AS DECIMAL(26,2)) AS amount FROM l
UNION ALL SELECT 'spu', count(*) FILTER (WHERE no_spu), CAST(COALESCE(sum(amt) FILTER (WHERE no_spu), 0) AS DECIMAL(26,2)) FROM l
UNION ALL SELECT 'trademark', count(*) FILTER (WHERE no_tm), CAST(COALESCE(sum(amt) FILTER (WHERE no_tm), 0) AS DECIMAL(26,2)) FROM l
UNION ALL SELECT 'category3', count(*) FILTER (WHERE no_cat), CAST(COALESCE(sum(amt) FILTER (WHERE no_cat), 0) AS DECIMAL(26,2)) FROM l
