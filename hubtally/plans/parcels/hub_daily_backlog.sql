-- Arrived, closed and waiting parcels per hub and day.
WITH scans AS (SELECT * FROM {{market_scans}} WHERE shipment_id IS NOT NULL),
arrivals AS (
    SELECT DISTINCT ON (shipment_id) shipment_id, content_station_id AS station_id, grass_date AS came
    FROM scans
    WHERE status = 1 AND content_station_id IS NOT NULL
    ORDER BY grass_date, log_id
),
stays AS (
    SELECT station_id, came, IF(ended < came, came, ended) AS went
    FROM arrivals
    LEFT JOIN (SELECT shipment_id, min(grass_date) AS ended FROM scans WHERE status IN (4, 10, 150) GROUP BY ALL)
         USING (shipment_id)
),
days AS (SELECT DISTINCT date_id FROM calendar_days WHERE date_id <= (SELECT max(grass_date) FROM tracking_log))
SELECT station_id, date_id, count(*) FILTER (came = date_id) AS arrived, count(*) FILTER (went = date_id) AS closed,
       count(*) FILTER (went IS NULL OR went > date_id) AS backlog
FROM stays JOIN days ON came <= date_id
GROUP BY station_id, date_id
