-- Each parcel that was sent back or scanned as a return before November 2024.
WITH sent AS (
    SELECT shipment_id, min(grass_date) AS sent_back_date
    FROM {{market_scans}}
    WHERE status = 10 AND shipment_id IS NOT NULL AND grass_date < DATE '2024-11-01'
    GROUP BY ALL
), scanned AS (
    SELECT shipment_id, min(grass_date) FILTER (status = 202) AS returned_date,
           count(*) FILTER (status = 203) AS failures,
           first(status ORDER BY ctime DESC NULLS LAST, log_id DESC) AS last_status,
           first(user_id ORDER BY ctime DESC NULLS LAST, log_id DESC) AS last_user_id
    FROM (SELECT DISTINCT * FROM return_pickup_log)
    WHERE grass_region = 'PH' AND tz_type = 'local' AND status IN (201, 202, 203) AND shipment_id IS NOT NULL
      AND grass_date < DATE '2024-11-01'
    GROUP BY ALL
)
SELECT shipment_id,
       CASE WHEN sent_back_date IS NULL THEN 'not_sent_back' WHEN returned_date IS NOT NULL THEN 'returned'
            WHEN last_status IS NULL THEN 'unassigned' WHEN last_status = 203 THEN 'failed'
            ELSE 'with_driver' END AS state,
       sent_back_date, returned_date, coalesce(failures, 0) AS failed_attempts, last_user_id,
       (coalesce(returned_date, DATE '2024-11-01') - sent_back_date)::INTEGER AS days_open
FROM sent FULL JOIN scanned USING (shipment_id)
