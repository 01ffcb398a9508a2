SELECT kafka_offset,
       CAST(DATE '1970-01-01' + CAST(floor((epoch(recv_time) + 28800) / 86400) AS INTEGER) AS DATE) AS arrival_day,
       line
FROM app_log
