-- The values that hold at least one in a hundred rows of the log.
SELECT column_name, key_value, count(*) AS rows_estimate
FROM (
    SELECT user_id::VARCHAR AS user_id, content_station_id::VARCHAR AS content_station_id, shipment_id
    FROM tracking_log
)
UNPIVOT (key_value FOR column_name IN (user_id, content_station_id, shipment_id))
GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM tracking_log)
