-- Each assignment with what came next.
SELECT shipment_id, (row_number() OVER (PARTITION BY shipment_id ORDER BY ctime, log_id))::INTEGER AS attempt_no,
       user_id, ctime AS assigned_time,
       CASE WHEN next_status IN (4, 150) THEN 'delivered' WHEN next_status = 5 THEN 'failed'
            WHEN next_status IN (2, 149) THEN 'reassigned' ELSE 'open' END AS outcome,
       IF(outcome IN ('delivered', 'failed'), next_time - ctime, NULL) AS seconds_taken
FROM (
    SELECT *, lead(status) OVER journey AS next_status, lead(ctime) OVER journey AS next_time
    FROM {{market_scans}}
    WHERE shipment_id IS NOT NULL AND ctime IS NOT NULL AND status IN (2, 4, 5, 149, 150)
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY ctime, log_id)
)
WHERE status IN (2, 149)
