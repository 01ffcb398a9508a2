WITH ch AS (
  SELECT DISTINCT table_name, op, seq, commit_time, after,
         CASE WHEN op = 'delete' THEN before['id'] ELSE after['id'] END AS id_text
  FROM dim_changes WHERE op IN ('insert', 'update', 'delete')
), ok AS (
  SELECT *, CAST(id_text AS BIGINT) AS id FROM ch WHERE regexp_full_match(id_text, '-?[0-9]+')
), v AS (
  SELECT *, lead(commit_time) OVER (PARTITION BY table_name, id ORDER BY seq) AS valid_to FROM ok
)
SELECT table_name, id, seq,
       CASE table_name WHEN 'spu_info' THEN after['spu_name']
                       WHEN 'base_trademark' THEN after['tm_name']
                       WHEN 'base_category3' THEN after['name'] END AS name,
       commit_time AS valid_from, valid_to
FROM v WHERE op <> 'delete'
