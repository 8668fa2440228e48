-- The reportable order lines of both channels.
SELECT buyer_id AS userid, order_id AS orderid, create_timestamp AS create_time, 'marketplace' AS channel
FROM order_items
WHERE is_bi_excluded = 0 AND grass_date IS NOT NULL
UNION ALL
SELECT user_id, TRY_CAST(regexp_extract(order_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT), create_time, 'digital'
FROM digital_orders
WHERE IF(final_price = 0, payment_status = 'P2', final_price IS NOT NULL)
