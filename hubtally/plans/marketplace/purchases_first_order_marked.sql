-- The purchases of both channels, marking those at the instant of the buyer's first order.
SELECT purchase.*,
       IF(create_micros = (SELECT min(create_time) * 1000000 FROM {{all_orders_union}} AS line
                           WHERE line.userid = purchase.userid), 1, 0) AS is_first_order
FROM (
    SELECT grass_date, userid, shopid, epoch_us(create_time - INTERVAL 8 HOUR) AS create_micros
    FROM marketplace_facts
    WHERE is_shopid_excluded = 0
    UNION ALL
    SELECT grass_date, user_id, 0, create_time * 1000000 FROM digital_orders
) AS purchase
