-- Self-registered accounts in good standing per day.
SELECT registration_date, count(DISTINCT userid) AS daily_new_user,
       (sum(count(DISTINCT userid)) OVER (ORDER BY registration_date))::BIGINT AS running_total
FROM {{user_snapshot_yesterday}} JOIN {{counted_accounts}} USING (userid)
WHERE is_backend_created = 0 AND registration_date IS NOT NULL
GROUP BY registration_date
