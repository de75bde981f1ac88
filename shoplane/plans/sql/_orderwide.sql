lines AS (
  SELECT TRY_CAST(data->>'$.id' AS BIGINT) AS id,
         TRY_CAST(data->>'$.order_id' AS BIGINT) AS order_id,
         TRY_CAST(data->>'$.sku_id' AS BIGINT) AS sku_id,
         data->>'$.sku_name' AS sku_name,
         TRY_CAST(data->>'$.order_price' AS DECIMAL(16, 2)) AS order_price,
         TRY_CAST(data->>'$.sku_num' AS INTEGER) AS sku_num,
         try_strptime(data->>'$.create_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS create_time,
         data->>'$.source_type' AS source_type_id,
         TRY_CAST(data->>'$.source_id' AS BIGINT) AS source_id,
         TRY_CAST(data->>'$.split_total_amount' AS DECIMAL(16, 2)) AS split_total_amount,
         TRY_CAST(data->>'$.split_activity_amount' AS DECIMAL(16, 2)) AS split_activity_amount,
         TRY_CAST(data->>'$.split_coupon_amount' AS DECIMAL(16, 2)) AS split_coupon_amount
  FROM shop WHERE table_name = 'order_detail' AND type = 'insert'
),
order_changes AS (
  SELECT TRY_CAST(data->>'$.id' AS BIGINT) AS oid,
         data->>'$.consignee' AS consignee, data->>'$.consignee_tel' AS consignee_tel,
         TRY_CAST(data->>'$.total_amount' AS DECIMAL(16, 2)) AS total_amount,
         data->>'$.order_status' AS order_status,
         TRY_CAST(data->>'$.user_id' AS BIGINT) AS user_id,
         data->>'$.payment_way' AS payment_way, data->>'$.delivery_address' AS delivery_address,
         data->>'$.order_comment' AS order_comment, data->>'$.out_trade_no' AS out_trade_no,
         data->>'$.trade_body' AS trade_body,
         try_strptime(data->>'$.operate_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS operate_time,
         try_strptime(data->>'$.expire_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS expire_time,
         data->>'$.process_status' AS process_status, data->>'$.tracking_no' AS tracking_no,
         TRY_CAST(data->>'$.parent_order_id' AS BIGINT) AS parent_order_id,
         TRY_CAST(data->>'$.province_id' AS BIGINT) AS province_id,
         TRY_CAST(data->>'$.activity_reduce_amount' AS DECIMAL(16, 2)) AS activity_reduce_amount,
         TRY_CAST(data->>'$.coupon_reduce_amount' AS DECIMAL(16, 2)) AS coupon_reduce_amount,
         TRY_CAST(data->>'$.original_total_amount' AS DECIMAL(16, 2)) AS original_total_amount,
         TRY_CAST(data->>'$.feight_fee' AS DECIMAL(16, 2)) AS feight_fee,
         TRY_CAST(data->>'$.feight_fee_reduce' AS DECIMAL(16, 2)) AS feight_fee_reduce,
         try_strptime(data->>'$.refundable_time', '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS refundable_time,
         type, old, ts AS order_ts, change_offset AS order_change_offset
  FROM shop WHERE table_name = 'order_info' AND type IN ('insert', 'update')
),
line_activities AS (
  SELECT TRY_CAST(data->>'$.order_detail_id' AS BIGINT) AS line_id,
         TRY_CAST(data->>'$.id' AS BIGINT) AS order_detail_activity_id,
         TRY_CAST(data->>'$.activity_id' AS BIGINT) AS activity_id,
         TRY_CAST(data->>'$.activity_rule_id' AS BIGINT) AS activity_rule_id
  FROM shop WHERE table_name = 'order_detail_activity' AND type = 'insert'
),
line_coupons AS (
  SELECT TRY_CAST(data->>'$.order_detail_id' AS BIGINT) AS line_id,
         TRY_CAST(data->>'$.id' AS BIGINT) AS order_detail_coupon_id,
         TRY_CAST(data->>'$.coupon_id' AS BIGINT) AS coupon_id,
         TRY_CAST(data->>'$.coupon_use_id' AS BIGINT) AS coupon_use_id
  FROM shop WHERE table_name = 'order_detail_coupon' AND type = 'insert'
),
order_wide AS (
  SELECT l.id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, l.create_time,
         l.source_type_id, dic.dic_name AS source_type_name, l.source_id, l.split_total_amount,
         l.split_activity_amount, l.split_coupon_amount,
         o.consignee, o.consignee_tel, o.total_amount, o.order_status, o.user_id, o.payment_way,
         o.delivery_address, o.order_comment, o.out_trade_no, o.trade_body, o.operate_time,
         o.expire_time, o.process_status, o.tracking_no, o.parent_order_id, o.province_id,
         o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount,
         o.feight_fee, o.feight_fee_reduce, o.refundable_time,
         a.order_detail_activity_id, a.activity_id, a.activity_rule_id,
         c.order_detail_coupon_id, c.coupon_id, c.coupon_use_id,
         o.type, CAST(o.old AS MAP(VARCHAR, VARCHAR)) AS old, make_timestamp(o.order_ts * 1000000) AS row_op_ts, o.order_ts,
         o.order_change_offset
  FROM lines l
  JOIN base_dic dic ON dic.dic_code = l.source_type_id
  JOIN order_changes o ON o.oid = l.order_id
  LEFT JOIN line_activities a ON a.line_id = l.id
  LEFT JOIN line_coupons c ON c.line_id = l.id
),
placed AS (
  SELECT *, CAST(create_time + INTERVAL 8 HOUR AS DATE) AS date_id
  FROM order_wide WHERE type = 'insert'
)
