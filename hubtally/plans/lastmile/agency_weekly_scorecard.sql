-- Drivers and parcels per week and agency of the day.
SELECT *, delivered / nullif(assigned, 0) AS success_rate
FROM (
    SELECT date_trunc('week', grass_date)::DATE AS week_start,
           IF(history.valid_from IS NULL, listed.agency, history.agency) AS agency,
           count(DISTINCT user_id) AS drivers, count(DISTINCT (user_id, grass_date)) AS worked_days,
           count(DISTINCT shipment_id) FILTER (status IN (2, 149)) AS assigned,
           count(DISTINCT shipment_id) FILTER (status IN (4, 150)) AS delivered
    FROM {{market_scans}} AS scan
    JOIN (SELECT driver_id, max(trim(agency, ' ')) AS agency FROM driver_list GROUP BY ALL) AS listed
      ON listed.driver_id = scan.user_id
    ASOF LEFT JOIN {{agency_history_merge}} AS history
      ON history.driver_id = scan.user_id AND scan.grass_date >= history.valid_from
    WHERE status IN (2, 4, 149, 150)
    GROUP BY ALL
)
