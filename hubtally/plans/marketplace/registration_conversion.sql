-- How soon the accounts of each registration week order.
WITH accounts AS (
    SELECT user_id, min(registration_timestamp) AS registered_at
    FROM user_snapshots
    WHERE grass_date = DATE '2022-03-31' AND status = 1 AND is_backend_created = 0
      AND registration_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('week', make_timestamp((registered_at + 28800) * 1000000))::DATE AS week_start,
       count(*) AS registered, count(create_time) AS converted,
       count(*) FILTER (create_time <= registered_at + 86400) AS within_1d,
       count(*) FILTER (create_time <= registered_at + 7 * 86400) AS within_7d,
       count(*) FILTER (create_time <= registered_at + 30 * 86400) AS within_30d
FROM accounts ASOF LEFT JOIN {{all_orders_union}} ON userid = user_id AND registered_at <= create_time
GROUP BY ALL
