-- Runs of seven or more rostered days.
WITH days AS (
    SELECT DISTINCT driver_id, status_date
    FROM driver_days
    WHERE driver_id IS NOT NULL AND status_date IS NOT NULL
),
starts AS (SELECT driver_id, status_date AS first_date FROM days EXCEPT SELECT driver_id, status_date + 1 FROM days),
ends AS (SELECT driver_id, status_date AS last_date FROM days EXCEPT SELECT driver_id, status_date - 1 FROM days)
SELECT starts.driver_id, first_date, last_date, (last_date - first_date + 1)::INTEGER AS streak_days
FROM starts ASOF JOIN ends ON ends.driver_id = starts.driver_id AND first_date <= last_date
WHERE streak_days >= 7
