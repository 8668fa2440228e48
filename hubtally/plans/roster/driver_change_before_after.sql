-- Worked days and deliveries in the fortnights before and from each roster change.
WITH worked AS (
    SELECT operator_id, grass_date, count(DISTINCT shipment_id) FILTER (status IN (4, 150)) AS parcels
    FROM {{scan_operators}}
    WHERE grass_region = 'PH' AND tz_type = 'local' AND shipment_id IS NOT NULL AND status IN (2, 149, 4, 150)
    GROUP BY ALL
), compared AS (
    SELECT driver_id, status_date, attribute, old_value, new_value,
           count(*) FILTER (grass_date < status_date) AS days_before,
           count(*) FILTER (grass_date >= status_date) AS days_after,
           coalesce(sum(parcels) FILTER (grass_date < status_date), 0)::BIGINT AS delivered_before,
           coalesce(sum(parcels) FILTER (grass_date >= status_date), 0)::BIGINT AS delivered_after
    FROM {{driver_change_log}}
    LEFT JOIN worked ON operator_id = driver_id AND grass_date BETWEEN status_date - 14 AND status_date + 13
    GROUP BY ALL
)
SELECT *, delivered_before / nullif(days_before, 0) AS rate_before,
       delivered_after / nullif(days_after, 0) AS rate_after
FROM compared
