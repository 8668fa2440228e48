-- Buyers, sellers and visitors per week, month and quarter.
WITH events AS (
    SELECT grass_date, userid, shopid, true AS is_purchase FROM {{purchases_first_order_marked}}
    UNION ALL
    SELECT grass_date, user_id, NULL, false FROM active_users
)
SELECT grain, date_trunc(grain, grass_date)::DATE AS period_start,
       count(DISTINCT userid) FILTER (is_purchase) AS buyers, count(DISTINCT shopid) AS sellers,
       count(DISTINCT userid) FILTER (NOT is_purchase) AS active_user_count
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM events JOIN {{counted_accounts}} USING (userid))
GROUP BY ALL
