pays AS (
  SELECT TRY_CAST(data->>'$.order_id' AS BIGINT) AS pay_order_id,
         data->>'$.payment_type' AS payment_type_code, d.dic_name AS payment_type_name,
         try_strptime(data->>'$.callback_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS callback_time,
         ts AS pay_ts, change_offset AS pay_offset
  FROM shop JOIN base_dic d ON d.dic_code = data->>'$.payment_type'
  WHERE table_name = 'payment_info' AND type = 'update' AND data->>'$.payment_status' = '1602'
),
paid AS (
  SELECT * FROM (
    SELECT p.*, pay.payment_type_code, pay.payment_type_name, pay.callback_time, pay.pay_ts,
           row_number() OVER (PARTITION BY p.id
                              ORDER BY pay.pay_ts DESC, pay.pay_offset DESC,
                                       p.activity_id DESC NULLS LAST,
                                       p.coupon_id DESC NULLS LAST) AS pay_rank
    FROM placed p JOIN pays pay
      ON pay.pay_order_id = p.order_id AND abs(p.order_ts - pay.pay_ts) <= 905)
  WHERE pay_rank = 1
)
