-- Each driver's runs of scans with no pause of more than four hours.
WITH paused AS (
    SELECT *, ctime - lag(ctime) OVER (PARTITION BY user_id ORDER BY ctime) AS pause
    FROM {{market_scans}}
    WHERE user_id <> 0 AND ctime IS NOT NULL AND status IN (2, 4, 5, 50, 137, 149, 150)
)
SELECT user_id AS driver_id, min(ctime) AS start_time, max(ctime) AS end_time, count(*) AS scans,
       count(DISTINCT shipment_id) FILTER (status IN (4, 150)) AS delivered
FROM (SELECT *, sum(IF(pause > 14400, 1, 0)) OVER (PARTITION BY user_id ORDER BY ctime) AS session_no FROM paused)
GROUP BY user_id, session_no
