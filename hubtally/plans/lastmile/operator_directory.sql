-- Everyone who scans parcels.
SELECT operator_id, arg_max(regexp_replace(operator, '^[^\]]*\]', ''), log_id) AS operator_name,
       count(*) AS scans, count(*) FILTER (user_id = 0) AS recovered_scans,
       min(grass_date) AS first_date, max(grass_date) AS last_date
FROM (SELECT DISTINCT * FROM {{scan_operators}})
WHERE length(operator) > 0 AND operator_id IS NOT NULL
GROUP BY ALL
