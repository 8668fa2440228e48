-- Each month's users by the channels in which they bought: 1 is the marketplace, 2 digital products.
WITH events AS (
    SELECT grass_date, userid, 1 AS channel FROM marketplace_facts WHERE is_shopid_excluded = 0
    UNION ALL SELECT grass_date, user_id, 2 FROM digital_orders
    UNION ALL SELECT grass_date, user_id, 0 FROM active_users
)
SELECT month_start, count(*) FILTER (channels = 3) AS both_channels, count(*) FILTER (channels = 1) AS marketplace_only,
       count(*) FILTER (channels = 2) AS digital_only, count(*) FILTER (channels = 0) AS visit_only
FROM (
    SELECT date_trunc('month', grass_date)::DATE AS month_start, userid, bit_or(channel) AS channels
    FROM events
    GROUP BY ALL
)
WHERE userid IS NOT NULL
GROUP BY ALL
