-- Each driver's agencies as validity intervals.
SELECT driver_id, transfer_date AS valid_from,
       lead(transfer_date) OVER career AS valid_to, max(trim(agency_history, ' ')) AS agency,
       (valid_to IS NULL)::INTEGER AS is_current
FROM agency_transfers
WHERE driver_id IS NOT NULL AND transfer_date IS NOT NULL
GROUP BY driver_id, transfer_date
WINDOW career AS (PARTITION BY driver_id ORDER BY transfer_date)
