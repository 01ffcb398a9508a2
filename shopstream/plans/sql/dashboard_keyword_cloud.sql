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
    COALESCE(json_type(line, '$.err') = 'OBJECT', false) AS has_err, line AS raw
  FROM k WHERE kind = 'page'
)
, heads AS (
  SELECT id AS order_id, max(user_id) AS user_id, max(province_id) AS province_id
  FROM order_info GROUP BY id
), w AS (
  SELECT d.id AS detail_id, d.order_id, d.sku_id, d.sku_num, d.split_total_amount, d.create_time,
         epoch_ms(try_strptime(d.create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS t
  FROM order_detail d JOIN heads h ON d.order_id = h.order_id
), pay AS (
  SELECT w.order_id, w.sku_id, w.split_total_amount, p.pt
  FROM (SELECT *, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS pt FROM payment_info) p
  JOIN w ON p.order_id = w.order_id AND w.t >= p.pt - 900000 AND w.t <= p.pt + 5000
), disp AS (
  SELECT epoch_ms(event_time) AS ms, unnest(CAST(json_extract(raw, '$.displays') AS JSON[])) AS d FROM pg
  WHERE json_type(raw, '$.displays') = 'ARRAY'
), ev AS (
  SELECT 'click' AS source, CAST(item AS BIGINT) AS sku_id, epoch_ms(event_time) AS event_ms,
         0 AS display_ct, 1 AS click_ct, 0 AS favor_ct, 0 AS cart_ct, 0 AS order_sku_num,
         CAST(0 AS DECIMAL(16,2)) AS order_amount, CAST(0 AS DECIMAL(16,2)) AS payment_amount,
         CAST(0 AS DECIMAL(16,2)) AS refund_amount, 0 AS comment_ct, 0 AS good_comment_ct,
         CAST(NULL AS BIGINT) AS order_id, CAST(NULL AS BIGINT) AS paid_order_id, CAST(NULL AS BIGINT) AS refund_order_id
  FROM pg WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND regexp_full_match(item, '-?[0-9]+')
  UNION ALL
  SELECT 'display', CAST(json_extract_string(d, '$.item') AS BIGINT), ms, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, NULL, NULL, NULL
  FROM disp WHERE json_extract_string(d, '$.item_type') = 'sku_id' AND regexp_full_match(json_extract_string(d, '$.item'), '-?[0-9]+')
  UNION ALL
  SELECT 'favor', sku_id, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')), 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, NULL, NULL, NULL FROM favor_info
  UNION ALL
  SELECT 'cart', sku_id, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')), 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, NULL, NULL, NULL FROM cart_info
  UNION ALL
  SELECT 'order', sku_id, t, 0, 0, 0, 0, sku_num, split_total_amount, 0, 0, 0, 0, order_id, NULL, NULL FROM w
  UNION ALL
  SELECT 'payment', sku_id, pt, 0, 0, 0, 0, 0, 0, split_total_amount, 0, 0, 0, NULL, order_id, NULL FROM pay
  UNION ALL
  SELECT 'refund', sku_id, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')), 0, 0, 0, 0, 0, 0, 0, COALESCE(refund_amount, 0), 0, 0, NULL, NULL, order_id FROM refund_info
  UNION ALL
  SELECT 'comment', sku_id, epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')), 0, 0, 0, 0, 0, 0, 0, 0, 1,
         CASE WHEN appraise = '1201' THEN 1 ELSE 0 END, NULL, NULL, NULL FROM comment_info
), events AS (
  SELECT * FROM ev WHERE event_ms IS NOT NULL AND sku_id IS NOT NULL
), dims AS (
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
  SELECT event_ms - event_ms % 10000 AS s, sku_id,
         sum(display_ct) AS display_ct, sum(click_ct) AS click_ct, sum(favor_ct) AS favor_ct,
         sum(cart_ct) AS cart_ct, sum(order_sku_num) AS order_sku_num,
         CAST(sum(order_amount) AS DECIMAL(26,2)) AS order_amount, count(DISTINCT order_id) AS order_ct,
         CAST(sum(payment_amount) AS DECIMAL(26,2)) AS payment_amount, count(DISTINCT paid_order_id) AS paid_order_ct,
         count(DISTINCT refund_order_id) AS refund_order_ct, CAST(sum(refund_amount) AS DECIMAL(26,2)) AS refund_amount,
         sum(comment_ct) AS comment_ct, sum(good_comment_ct) AS good_comment_ct, min(event_ms) AS ts
  FROM events GROUP BY 1, 2
), ps AS (
  SELECT make_timestamptz(s * 1000) AS stt, make_timestamptz((s + 10000) * 1000) AS edt, g.sku_id,
         k.sku_name, k.price AS sku_price, k.spu_id, spu.name AS spu_name, k.tm_id, tm.name AS tm_name,
         k.category3_id, c3.name AS category3_name, display_ct, click_ct, favor_ct, cart_ct, order_sku_num,
         order_amount, order_ct, payment_amount, paid_order_ct, refund_order_ct, refund_amount,
         comment_ct, good_comment_ct, ts,
         CAST(DATE '1970-01-01' + CAST(floor((s / 1000 + 28800) / 86400) AS INTEGER) AS DATE) AS dt
  FROM g LEFT JOIN sku_info k ON k.id = g.sku_id
  LEFT JOIN dims spu ON spu.table_name = 'spu_info' AND spu.id = k.spu_id
  LEFT JOIN dims tm ON tm.table_name = 'base_trademark' AND tm.id = k.tm_id
  LEFT JOIN dims c3 ON c3.table_name = 'base_category3' AND c3.id = k.category3_id
)
, kw AS (
  SELECT stt, edt, unnest(list_distinct(list_filter(regexp_split_to_array(lower(spu_name), '\s+'), lambda x: length(x) > 0))) AS keyword,
         click_ct, cart_ct, order_ct
  FROM ps WHERE spu_name IS NOT NULL
), pk AS (
  SELECT stt, edt, keyword, 'CLICK' AS source, sum(click_ct) AS ct FROM kw GROUP BY ALL
  UNION ALL SELECT stt, edt, keyword, 'CART', sum(cart_ct) FROM kw GROUP BY ALL
  UNION ALL SELECT stt, edt, keyword, 'ORDER', sum(order_ct) FROM kw GROUP BY ALL
)
, sw AS (
  SELECT event_time, unnest(list_filter(regexp_split_to_array(lower(item), '\s+'), lambda x: length(x) > 0)) AS keyword
  FROM pg WHERE page_id = 'good_list' AND item_type = 'keyword' AND item IS NOT NULL
), sk AS (
  SELECT make_timestamptz((epoch_ms(event_time) - epoch_ms(event_time) % 10000) * 1000) AS stt,
         make_timestamptz((epoch_ms(event_time) - epoch_ms(event_time) % 10000 + 10000) * 1000) AS edt,
         keyword, 'SEARCH' AS source, count(*) AS ct
  FROM sw GROUP BY ALL
), allk AS (
  SELECT stt, keyword, source, ct FROM sk
  UNION ALL SELECT stt, keyword, source, ct FROM pk WHERE ct <> 0
), cloud AS (
  SELECT keyword,
         sum(ct * CASE source WHEN 'SEARCH' THEN 10 WHEN 'ORDER' THEN 3 WHEN 'CART' THEN 2 WHEN 'CLICK' THEN 1 ELSE 0 END) AS score,
         sum(ct) AS raw_ct
  FROM allk WHERE CAST(DATE '1970-01-01' + CAST(floor((epoch(stt) + 28800) / 86400) AS INTEGER) AS DATE) = DATE '2024-03-09'
  GROUP BY keyword
)
SELECT CAST(row_number() OVER (ORDER BY raw_ct DESC, keyword) AS INTEGER) AS rank, keyword, score, raw_ct
FROM cloud ORDER BY rank LIMIT 20
