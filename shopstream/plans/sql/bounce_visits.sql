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
)
SELECT e.kafka_offset, e.mid, e.event_time FROM pg e
WHERE e.last_page_id IS NULL AND NOT EXISTS (
  SELECT 1 FROM pg f WHERE f.mid = e.mid AND f.last_page_id IS NOT NULL
    AND f.event_time > e.event_time AND f.event_time <= e.event_time + INTERVAL 10 SECOND)
