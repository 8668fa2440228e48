-- The drivers that the attrition model scores, with their label and split.
SELECT driver_id, (max(status_date) < DATE '2024-10-25')::INTEGER AS has_left, (driver_id % 5 = 0)::INTEGER AS is_test
FROM driver_days
WHERE driver_id IS NOT NULL
GROUP BY driver_id
HAVING bool_or(status_date BETWEEN DATE '2024-10-09' AND DATE '2024-10-15')
