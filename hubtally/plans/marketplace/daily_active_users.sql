-- Daily visitors in and out of good standing.
SELECT grass_date, count(DISTINCT userid) AS a1_user_count,
       count(DISTINCT user_id) - count(DISTINCT userid) AS excluded_user_count
FROM active_users LEFT JOIN {{counted_accounts}} ON userid = user_id
WHERE user_id IS NOT NULL
GROUP BY grass_date
