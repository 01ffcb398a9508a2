WITH v AS (
  SELECT *,
         epoch_ms(try_strptime(COALESCE(operate_time, create_time) || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS vt
  FROM order_info
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY vt IS NULL, vt DESC, recv_time DESC,
                                                    order_status DESC) AS rn FROM v) WHERE rn = 1
), o AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor((epoch(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) + 28800) / 86400) AS INTEGER) AS DATE) AS day FROM cur
), po AS (
  SELECT user_id, day, count(*) AS orders, sum(total_amount) AS ordered FROM o GROUP BY ALL
), lp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY recv_time DESC, create_time DESC,
                                               payment_type DESC) AS rn
    FROM payment_info) WHERE rn = 1
), pp AS (
  SELECT user_id, CAST(DATE '1970-01-01' + CAST(floor((epoch(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) + 28800) / 86400) AS INTEGER) AS DATE) AS day,
         count(*) AS payments, sum(total_amount) AS paid FROM lp GROUP BY ALL
)
SELECT COALESCE(po.user_id, pp.user_id) AS user_id, COALESCE(po.day, pp.day) AS day,
       COALESCE(po.orders, 0) AS orders, CAST(COALESCE(po.ordered, 0) AS DECIMAL(26,2)) AS ordered,
       COALESCE(pp.payments, 0) AS payments, CAST(COALESCE(pp.paid, 0) AS DECIMAL(26,2)) AS paid
FROM po FULL OUTER JOIN pp ON po.user_id IS NOT DISTINCT FROM pp.user_id AND po.day IS NOT DISTINCT FROM pp.day
