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
)
SELECT CAST(DATE '1970-01-01' + CAST(floor((CAST(json_extract_string(line, '$.ts') AS BIGINT) / 1000 + 28800) / 86400) AS INTEGER) AS DATE) AS day,
       CASE WHEN json_type(line, '$.err.error_code') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.err.error_code') AS BIGINT)
            WHEN json_type(line, '$.err.error_code') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.err.error_code'), '-?[0-9]+') THEN CAST(json_extract_string(line, '$.err.error_code') AS BIGINT) END AS error_code,
       json_extract_string(line, '$.common.vc') AS vc, count(*) AS errors,
       count(DISTINCT json_extract_string(line, '$.common.mid')) AS devices
FROM k WHERE kind <> 'malformed' AND json_type(line, '$.err') = 'OBJECT'
GROUP BY ALL
