-- The differences between successive reloads.
WITH kept AS (
    SELECT DISTINCT ON (user_id, grass_date) user_id, grass_date, status,
           [status, registration_timestamp, is_backend_created] AS state
    FROM user_snapshots
    ORDER BY status DESC NULLS LAST, registration_timestamp DESC NULLS LAST, is_backend_created DESC NULLS LAST
),
reloads AS (SELECT grass_date, lead(grass_date) OVER (ORDER BY grass_date) AS next_date FROM kept GROUP BY grass_date),
earlier AS (
    SELECT user_id, next_date AS grass_date, status, state
    FROM kept JOIN reloads USING (grass_date)
    WHERE next_date IS NOT NULL
)
SELECT grass_date, user_id,
       CASE WHEN earlier.state IS NULL THEN 'added' WHEN kept.state IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       earlier.status AS old_status, kept.status AS new_status
FROM kept FULL JOIN earlier USING (user_id, grass_date)
WHERE kept.state IS DISTINCT FROM earlier.state AND grass_date > (SELECT min(grass_date) FROM user_snapshots)
