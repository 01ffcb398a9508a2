WITH v AS (
  SELECT *, epoch_ms(try_strptime(COALESCE(operate_time, create_time) || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS vt
  FROM order_info
), o AS (
  SELECT id, order_status, total_amount FROM v
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY vt IS NULL, vt DESC, recv_time DESC, order_status DESC) = 1
), once AS (
  SELECT order_id, total_amount FROM payment_info
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY recv_time DESC, order_id DESC, total_amount DESC) = 1
), p AS (
  SELECT order_id, count(*) AS payments, sum(total_amount) AS paid FROM once GROUP BY order_id
), j AS (
  SELECT COALESCE(o.id, p.order_id) AS order_id, o.order_status, o.total_amount AS due,
         COALESCE(p.payments, 0) AS payments, COALESCE(p.paid, 0) AS paid, o.id IS NULL AS unknown
  FROM o FULL JOIN p ON o.id = p.order_id
)
SELECT order_id,
       CASE WHEN unknown THEN 'unknown_order' WHEN payments = 0 THEN 'missing_payment'
            WHEN order_status <> 'paid' THEN 'status_behind' WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS issue,
       order_status, due, payments, CAST(paid AS DECIMAL(26,2)) AS paid
FROM j
WHERE unknown OR (payments = 0 AND order_status = 'paid') OR (payments > 0 AND (order_status <> 'paid' OR paid <> due))
