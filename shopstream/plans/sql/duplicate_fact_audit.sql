SELECT 'app_log' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT line FROM app_log)) AS distinct_records, count(*) - (SELECT count(*) FROM (SELECT DISTINCT line FROM app_log)) AS repeated_rows FROM app_log
UNION ALL SELECT 'order_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM order_info)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM order_info)) FROM order_info
UNION ALL SELECT 'order_detail', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM order_detail)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM order_detail)) FROM order_detail
UNION ALL SELECT 'payment_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM payment_info)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM payment_info)) FROM payment_info
UNION ALL SELECT 'cart_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM cart_info)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM cart_info)) FROM cart_info
UNION ALL SELECT 'favor_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM favor_info)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM favor_info)) FROM favor_info
UNION ALL SELECT 'refund_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM refund_info)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM refund_info)) FROM refund_info
UNION ALL SELECT 'comment_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM comment_info)), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM comment_info)) FROM comment_info
