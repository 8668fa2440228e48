-- Which status follows which.
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT shipment_id) AS parcels,
       avg(duration) AS mean_seconds, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM (
    SELECT shipment_id, status AS from_status, lead(status) OVER journey AS to_status,
           lead(ctime) OVER journey - ctime AS duration
    FROM {{market_scans}}
    WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND ctime IS NOT NULL
    WINDOW journey AS (PARTITION BY shipment_id ORDER BY ctime, log_id)
)
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
