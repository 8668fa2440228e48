-- Rostered and working drivers per day.
WITH planned AS (SELECT DISTINCT status_date, driver_id, true AS is_planned FROM driver_days),
seen AS (
    SELECT DISTINCT grass_date AS status_date, operator_id AS driver_id, true AS is_seen
    FROM {{scan_operators}}
    WHERE grass_region = 'PH' AND tz_type = 'local' AND status IN (2, 4, 5, 50, 137, 149, 150)
)
SELECT status_date, count(is_planned) AS rostered, count(is_seen) AS working,
       count(*) - count(is_seen) AS without_scans, count(*) - count(is_planned) AS off_roster
FROM planned FULL JOIN seen USING (status_date, driver_id)
WHERE status_date IS NOT NULL AND driver_id IS NOT NULL
GROUP BY status_date
