-- Each account's runs of equal status.
WITH daily AS (
    SELECT user_id, grass_date, max(status) AS status
    FROM user_snapshots
    WHERE status IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT *
    FROM daily
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY user_id ORDER BY grass_date)
)
SELECT user_id, grass_date AS valid_from,
       lead(grass_date) OVER (PARTITION BY user_id ORDER BY grass_date) AS valid_to, status
FROM starts
