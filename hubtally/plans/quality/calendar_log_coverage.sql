-- The log's rows per calendar day of its months.
SELECT date_id, count(log_id) AS row_count, count(DISTINCT log_id) AS scans, count(DISTINCT shipment_id) AS parcels,
       count(DISTINCT log_id) FILTER (ingest_time::DATE > grass_date) AS late_scans,
       max(ingest_time) AS last_ingest_time
FROM (SELECT DISTINCT date_id FROM calendar_days) LEFT JOIN tracking_log ON grass_date = date_id
WHERE last_day(date_id) IN (SELECT last_day(grass_date) FROM tracking_log)
GROUP BY date_id
