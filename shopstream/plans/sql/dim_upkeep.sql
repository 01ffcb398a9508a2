WITH ch AS (
  SELECT table_name, op, seq, after,
         CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id_text
  FROM dim_changes WHERE op IN ('insert', 'update', 'delete')
), ok AS (
  SELECT *, CAST(id_text AS BIGINT) AS id FROM ch WHERE regexp_full_match(id_text, '-?[0-9]+')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC) AS rn FROM ok
)
SELECT table_name, id,
       CASE table_name WHEN 'spu_info' THEN after['spu_name']
                       WHEN 'base_trademark' THEN after['tm_name']
                       WHEN 'base_category3' THEN after['name'] END AS name,
       after AS attrs
FROM ranked WHERE rn = 1 AND op <> 'delete'
