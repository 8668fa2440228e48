-- The roster, flagging repeated driver-days.
SELECT *, (count(*) OVER driver_day > 1)::INTEGER AS is_duplicate
FROM driver_days
WINDOW driver_day AS (PARTITION BY driver_id, status_date)
