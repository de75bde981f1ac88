-- uses: records
WITH typed AS (
  SELECT table_name, type, ts, change_offset, data, TRY_CAST(data->>'$.id' AS BIGINT) AS id,
         TRY_CAST(data->>'$.order_id' AS BIGINT) AS order_id
  FROM shop
), orders AS (
  SELECT id AS order_id, data->>'$.order_status' AS order_status,
         TRY_CAST(data->>'$.total_amount' AS DECIMAL(16, 2)) AS total_amount,
         coalesce(TRY_CAST(data->>'$.feight_fee' AS DECIMAL(16, 2)), 0)
           - coalesce(TRY_CAST(data->>'$.feight_fee_reduce' AS DECIMAL(16, 2)), 0) AS freight
  FROM typed WHERE table_name = 'order_info' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, change_offset DESC) = 1
), amounts AS (
  SELECT table_name, order_id,
         coalesce(TRY_CAST(data->>(CASE table_name WHEN 'order_detail' THEN '$.split_total_amount'
                                   ELSE '$.total_amount' END) AS DECIMAL(16, 2)), 0) AS amount
  FROM typed
  WHERE id IS NOT NULL AND ((table_name = 'order_detail' AND type = 'insert')
     OR (table_name = 'payment_info' AND data->>'$.payment_status' = '1602')
     OR (table_name = 'refund_payment' AND data->>'$.refund_status' = '0702'))
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY ts DESC, change_offset DESC) = 1
), sums AS (
  SELECT order_id, sum(amount) FILTER (table_name = 'order_detail') AS lines,
         sum(amount) FILTER (table_name = 'payment_info') AS paid,
         sum(amount) FILTER (table_name = 'refund_payment') AS refunded
  FROM amounts GROUP BY order_id
), ids AS (
  SELECT order_id FROM orders
  UNION SELECT order_id FROM typed
  WHERE table_name IN ('order_detail', 'payment_info', 'refund_payment') AND order_id IS NOT NULL
)
SELECT order_id, order_status, total_amount, CAST(freight AS DECIMAL(16, 2)) AS freight,
       CAST(coalesce(lines, 0) AS DECIMAL(16, 2)) AS line_amount,
       CAST(coalesce(paid, 0) AS DECIMAL(16, 2)) AS paid_amount,
       CAST(coalesce(refunded, 0) AS DECIMAL(16, 2)) AS refunded_amount,
       CAST(total_amount - coalesce(lines, 0) - freight AS DECIMAL(16, 2)) AS line_gap,
       CAST(paid - total_amount AS DECIMAL(16, 2)) AS payment_gap
FROM ids LEFT JOIN orders USING (order_id) LEFT JOIN sums USING (order_id)
