-- Each assignment with its parcel's first delivery within twelve hours.
WITH scans AS (SELECT * FROM {{market_scans}} WHERE shipment_id IS NOT NULL AND ctime IS NOT NULL)
SELECT given.log_id, given.shipment_id, given.user_id, given.ctime AS assigned_time, min(done.ctime) AS delivered_time,
       (delivered_time IS NULL)::INTEGER AS is_missed
FROM scans AS given
LEFT JOIN scans AS done
     ON done.shipment_id = given.shipment_id AND done.status IN (4, 150)
       AND done.ctime BETWEEN given.ctime AND given.ctime + 43200
WHERE given.status IN (2, 149)
GROUP BY given.log_id, given.shipment_id, given.user_id, given.ctime
