WITH x AS (
  SELECT kafka_offset, recv_time, line, COALESCE(json_valid(line), false) AS ok FROM app_log
), k AS (
  SELECT *,
    CASE WHEN NOT ok OR json_type(line) <> 'OBJECT'
           OR COALESCE(json_type(line, '$.common'), '') <> 'OBJECT'
           OR COALESCE(json_type(line, '$.common.mid'), '') <> 'VARCHAR'
           OR length(json_extract_string(line, '$.common.mid')) = 0
           OR NOT (COALESCE(json_type(line, '$.ts'), '') IN ('UBIGINT', 'BIGINT')
                   OR (json_type(line, '$.ts') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(line, '$.ts'), '[0-9]+')))
         THEN 'malformed'
         WHEN json_type(line, '$.start') = 'OBJECT' THEN 'start'
         WHEN json_type(line, '$.page') = 'OBJECT' AND json_type(line, '$.page.page_id') = 'VARCHAR'
              AND length(json_extract_string(line, '$.page.page_id')) > 0 THEN 'page'
         ELSE 'other' END AS kind
  FROM x
), pg AS (
  SELECT kafka_offset, recv_time, line,
    json_extract_string(line, '$.common.mid') AS mid,
    json_extract_string(line, '$.common.uid') AS uid,
    json_extract_string(line, '$.common.vc') AS vc,
    json_extract_string(line, '$.common.ch') AS ch,
    json_extract_string(line, '$.common.ar') AS ar,
    json_extract_string(line, '$.common.is_new') AS is_new,
    json_extract_string(line, '$.page.page_id') AS page_id,
    json_extract_string(line, '$.page.last_page_id') AS last_page_id,
    json_extract_string(line, '$.page.item_type') AS item_type,
    json_extract_string(line, '$.page.item') AS item,
    CASE WHEN json_type(line, '$.page.duration_ms') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.page.duration_ms') AS BIGINT) END AS duration_ms,
    make_timestamptz(CAST(json_extract_string(line, '$.ts') AS BIGINT) * 1000) AS event_time,
    CAST(CASE WHEN json_type(line, '$.displays') = 'ARRAY' THEN json_array_length(line, '$.displays') ELSE 0 END AS INTEGER) AS display_ct,
    COALESCE(json_type(line, '$.err') = 'OBJECT', false) AS has_err
  FROM k WHERE kind = 'page'
), uv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, CAST(DATE '1970-01-01' + CAST(floor((epoch(event_time) + 28800) / 86400) AS INTEGER) AS DATE)
                                 ORDER BY event_time, kafka_offset) AS rn FROM pg) WHERE rn = 1
), uj AS (
  SELECT e.* FROM pg e
  WHERE e.last_page_id IS NULL AND NOT EXISTS (
    SELECT 1 FROM pg f WHERE f.mid = e.mid AND f.last_page_id IS NOT NULL
      AND f.event_time > e.event_time AND f.event_time <= e.event_time + INTERVAL 10 SECOND)
), rows AS (
  SELECT event_time AS t, vc, ch, ar, is_new, 1 AS uv, 0 AS pv, 0 AS sv, 0 AS uj, 0 AS dur FROM uv
  UNION ALL
  SELECT event_time, vc, ch, ar, is_new, 0, 1, CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END, 0,
         COALESCE(duration_ms, 0) FROM pg
  UNION ALL
  SELECT event_time, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM uj
), b AS (SELECT *, epoch_ms(t) - epoch_ms(t) % 10000 AS s FROM rows)
, vs AS (
SELECT make_timestamptz(s * 1000) AS stt, vc, ch, ar, is_new, sum(uv) AS uv_ct, sum(pv) AS pv_ct, sum(sv) AS sv_ct,
       sum(uj) AS uj_ct, sum(dur) AS dur_sum,
       CAST(DATE '1970-01-01' + CAST(floor((s / 1000 + 28800) / 86400) AS INTEGER) AS DATE) AS dt
FROM b GROUP BY s, vc, ch, ar, is_new
), d AS (SELECT * FROM vs WHERE dt = DATE '2024-03-09'), h AS (
  SELECT CAST(floor(((epoch(stt) + 28800) % 86400) / 3600) AS INTEGER) AS hr, sum(uv_ct) AS uv_ct,
         sum(pv_ct) AS pv_ct, sum(uj_ct) AS uj_ct, sum(CASE WHEN is_new = '1' THEN uv_ct ELSE 0 END) AS new_uv
  FROM d GROUP BY 1
)
SELECT CAST(r.range AS INTEGER) AS hr, lpad(CAST(r.range AS VARCHAR), 2, '0') AS hr_label,
       COALESCE(uv_ct, 0) AS uv_ct, COALESCE(pv_ct, 0) AS pv_ct, COALESCE(uj_ct, 0) AS uj_ct,
       COALESCE(new_uv, 0) AS new_uv
FROM range(24) r LEFT JOIN h ON h.hr = r.range
