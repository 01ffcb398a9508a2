WITH s AS (
  SELECT kafka_offset, line, string_split(line, ',') AS parts FROM sensor_log WHERE line IS NOT NULL
), f AS (
  SELECT kafka_offset, line, len(parts) AS n,
         trim(parts[1], ' '||chr(9)||chr(13)||chr(10)||chr(12)||chr(11)) AS id_t,
         trim(parts[2], ' '||chr(9)||chr(13)||chr(10)||chr(12)||chr(11)) AS ts_t,
         trim(parts[3], ' '||chr(9)||chr(13)||chr(10)||chr(12)||chr(11)) AS temp_t
  FROM s
), r AS (
  SELECT kafka_offset, id_t AS id, CAST(ts_t AS BIGINT) AS ts,
         make_timestamptz(CAST(ts_t AS BIGINT) * 1000000) AS event_time,
         CAST(temp_t AS DOUBLE) AS temperature
  FROM f WHERE n = 3 AND length(id_t) > 0 AND regexp_full_match(ts_t, '-?[0-9]+')
    AND regexp_full_match(temp_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
SELECT kafka_offset, id, temperature, id || ',' || CAST(temperature AS VARCHAR) AS csv_line
FROM r WHERE id = 'sensor_1'
