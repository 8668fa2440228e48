-- The accounts of the reload before the default as-of date.
SELECT DISTINCT user_id AS userid, status, (status IS DISTINCT FROM 1)::INTEGER AS is_fraud,
       make_timestamp((registration_timestamp + 28800) * 1000000)::DATE AS registration_date, is_backend_created
FROM user_snapshots
WHERE grass_date = DATE '2022-03-31'
