WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY recv_time DESC, create_time DESC,
                                               payment_type DESC) AS rn
    FROM payment_info) WHERE rn = 1
)
SELECT CAST(DATE '1970-01-01' + CAST(floor((epoch(try_strptime(create_time || ' +0800', '%Y-%m-%d %H:%M:%S %z')) + 28800) / 86400) AS INTEGER) AS DATE) AS day,
       payment_type, count(*) AS payments, CAST(sum(total_amount) AS DECIMAL(26,2)) AS amount,
       count(DISTINCT order_id) AS orders
FROM latest GROUP BY ALL
