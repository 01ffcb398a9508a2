WITH v AS (
  SELECT *,
         epoch_ms(try_strptime(COALESCE(operate_time, create_time) || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS vt
  FROM order_info
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY vt IS NULL, vt DESC, recv_time DESC,
                                                    order_status DESC) AS rn FROM v) WHERE rn = 1
), o AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor((epoch(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) + 28800) / 86400) AS INTEGER) AS DATE) AS day FROM cur
)
SELECT day, count(*) AS orders,
       CAST(COALESCE(sum(original_total_amount), 0) AS DECIMAL(26,2)) AS original,
       CAST(COALESCE(sum(activity_reduce_amount), 0) AS DECIMAL(26,2)) AS activity,
       CAST(COALESCE(sum(coupon_reduce_amount), 0) AS DECIMAL(26,2)) AS coupon,
       CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(26,2)) AS final
FROM o GROUP BY day
