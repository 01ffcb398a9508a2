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
), heads AS (
  SELECT id AS order_id, max(user_id) AS user_id FROM order_info GROUP BY id
), w AS (
  SELECT row_number() OVER () AS n, d.order_id, d.sku_id, d.split_total_amount, CAST(h.user_id AS VARCHAR) AS uid,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), c AS (
  SELECT TRY_CAST(item AS BIGINT) AS sku_id, uid, epoch_ms(event_time) AS t, last_page_id, kafka_offset
  FROM pg WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND regexp_full_match(item, '-?[0-9]+')
), m AS (
  SELECT w.*, c.t AS ct, c.last_page_id
  FROM w LEFT JOIN c ON c.sku_id = w.sku_id AND c.uid = w.uid AND c.t BETWEEN w.t - 86400000 AND w.t
  WHERE w.t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY c.t DESC NULLS LAST, c.kafka_offset DESC) = 1
)
SELECT ct IS NOT NULL AS credited, last_page_id AS source, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS amount, avg((t - ct) / 1000.0) AS avg_delay_s
FROM m GROUP BY ALL
