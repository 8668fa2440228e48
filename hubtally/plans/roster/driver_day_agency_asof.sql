-- Each driver-day's agency by the transfer history, or else by the driver list.
SELECT day.driver_id, status_date, history.valid_from AS transfer_date,
       IF(history.valid_from IS NULL, listed.agency, history.agency) AS agency,
       CASE WHEN history.valid_from IS NOT NULL THEN 'history' WHEN listed.driver_id IS NULL THEN 'none'
            ELSE 'list' END AS found_in,
       max(IF(trim(day.agency, ' ') <> IF(history.valid_from IS NULL, listed.agency, history.agency), 1, 0))
           AS roster_differs
FROM driver_days AS day
LEFT JOIN (SELECT driver_id, max(trim(agency, ' ')) AS agency FROM driver_list GROUP BY ALL) AS listed
     ON listed.driver_id = day.driver_id
ASOF LEFT JOIN {{agency_history_merge}} AS history
     ON history.driver_id = day.driver_id AND status_date >= history.valid_from
WHERE day.driver_id IS NOT NULL AND status_date IS NOT NULL
GROUP BY ALL
