-- Each buyer's first order.
SELECT DISTINCT ON (userid) userid, create_time AS first_order_time, channel
FROM {{all_orders_union}}
WHERE userid IS NOT NULL AND create_time IS NOT NULL
ORDER BY create_time, channel DESC
