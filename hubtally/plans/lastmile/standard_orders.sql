-- The delivery orders that the reports count.
SELECT * FROM delivery_orders WHERE channel_id = 1 AND grass_region = 'PH' AND tz_type = 'local'
