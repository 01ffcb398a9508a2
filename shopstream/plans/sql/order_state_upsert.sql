WITH v AS (
  SELECT *,
         epoch_ms(try_strptime(COALESCE(operate_time, create_time) || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS vt
  FROM order_info
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY vt IS NULL, vt DESC, recv_time DESC,
                                                    order_status DESC) AS rn
  FROM v
)
SELECT id, user_id, province_id, order_status, total_amount, activity_reduce_amount,
       coupon_reduce_amount, original_total_amount, create_time, operate_time
FROM ranked WHERE rn = 1
