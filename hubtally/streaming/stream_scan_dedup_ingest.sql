-- Each scan once.
SELECT DISTINCT * FROM tracking_log
