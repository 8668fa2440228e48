-- The dashboard that each daily reload of the accounts gives.
WITH good AS {{good_accounts}},
events AS (
    SELECT snapshot_date, grass_date, userid, shopid, IF(is_first_order = 1, 'first purchase', 'purchase') AS kind
    FROM {{purchases_first_order_marked}} JOIN good USING (userid)
    UNION ALL
    SELECT snapshot_date, make_timestamp((registration_timestamp + 28800) * 1000000)::DATE, userid, NULL, 'sign-up'
    FROM user_snapshots JOIN good ON userid = user_id AND snapshot_date = grass_date
    WHERE is_backend_created = 0
    UNION ALL
    SELECT snapshot_date, grass_date, userid, NULL, 'visit' FROM active_users JOIN good ON userid = user_id
)
SELECT snapshot_date, grass_date,
       count(DISTINCT userid) FILTER (kind = 'first purchase') AS daily_new_buyer,
       count(DISTINCT userid) FILTER (kind LIKE '%purchase') AS daily_buyer,
       count(DISTINCT shopid) AS daily_seller,
       nullif(count(DISTINCT userid) FILTER (kind = 'sign-up'), 0) AS daily_new_user,
       nullif(count(DISTINCT userid) FILTER (kind = 'visit'), 0) AS a1_user_count
FROM events
WHERE grass_date >= DATE '2022-01-01'
GROUP BY snapshot_date, grass_date
HAVING daily_buyer > 0
