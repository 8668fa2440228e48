-- The orders on which the order system and finance disagree.
WITH ordered AS (
    SELECT order_id, sum(item_amount) AS item_total, min(create_timestamp) * 1000000 AS placed
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
),
booked AS (
    SELECT order_id, sum(gross_amount) AS fact_total, epoch_us(min(create_time) - INTERVAL 8 HOUR) AS placed
    FROM (SELECT DISTINCT * FROM marketplace_facts)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN booked.order_id IS NULL THEN 'no_fact' WHEN ordered.order_id IS NULL THEN 'no_order'
            WHEN coalesce(ordered.placed <> booked.placed, true) THEN 'time_differs'
            WHEN coalesce(item_total <> fact_total, true) THEN 'amount_differs' END AS finding,
       item_total::DECIMAL(22, 2) AS item_total, fact_total::DECIMAL(22, 2) AS fact_total
FROM ordered FULL JOIN booked USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
