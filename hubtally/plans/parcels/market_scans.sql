-- The distinct scans of the reported market.
SELECT DISTINCT * FROM tracking_log WHERE grass_region = 'PH' AND tz_type = 'local'
