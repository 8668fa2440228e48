-- Moves between agencies.
WITH daily AS (
    SELECT driver_id, transfer_date, max(trim(agency_history, ' ')) AS agency
    FROM agency_transfers
    WHERE driver_id IS NOT NULL AND transfer_date IS NOT NULL AND trim(agency_history, ' ') <> ''
    GROUP BY ALL
),
stays AS (
    SELECT *
    FROM daily
    QUALIFY agency IS DISTINCT FROM lag(agency) OVER (PARTITION BY driver_id ORDER BY transfer_date)
)
SELECT earlier.agency AS from_agency, later.agency AS to_agency, count(*) AS moves,
       count(DISTINCT later.driver_id) AS drivers, avg(later.transfer_date - earlier.transfer_date) AS mean_stay_days
FROM stays AS later
ASOF JOIN stays AS earlier ON earlier.driver_id = later.driver_id AND later.transfer_date > earlier.transfer_date
GROUP BY ALL
