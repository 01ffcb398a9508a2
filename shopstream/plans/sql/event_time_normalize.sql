WITH rows AS (
  SELECT 'order_detail' AS table_name, id, create_time, recv_time FROM order_detail
  UNION ALL SELECT 'payment_info', id, create_time, recv_time FROM payment_info
  UNION ALL SELECT 'cart_info', id, create_time, recv_time FROM cart_info
  UNION ALL SELECT 'favor_info', id, create_time, recv_time FROM favor_info
  UNION ALL SELECT 'refund_info', id, create_time, recv_time FROM refund_info
  UNION ALL SELECT 'comment_info', id, create_time, recv_time FROM comment_info
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN epoch_ms(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) END AS ms
  FROM rows
)
SELECT table_name, id, create_time,
       COALESCE(ms, epoch_ms(recv_time)) AS event_ms,
       ms IS NULL AS used_fallback
FROM parsed
