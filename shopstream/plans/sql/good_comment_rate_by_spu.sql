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
), g AS (
  SELECT spu_id, count(*) AS comments, count(*) FILTER (WHERE appraise = '1201') AS good
  FROM comment_info GROUP BY spu_id
)
SELECT g.spu_id, d.name AS spu_name, comments, good, good / comments AS good_rate
FROM g LEFT JOIN dims d ON d.table_name = 'spu_info' AND d.id = g.spu_id
