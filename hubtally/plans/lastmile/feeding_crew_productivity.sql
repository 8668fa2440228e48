-- The groups of drivers connected by handovers.
WITH RECURSIVE
links AS (
    SELECT DISTINCT unnest([feeder_id, rider_id]) AS member, unnest([rider_id, feeder_id]) AS mate
    FROM {{handovers}}
),
reached AS (
    SELECT member, member AS origin FROM links GROUP BY member HAVING member < min(mate)
    UNION
    SELECT mate, origin FROM reached JOIN links USING (member) WHERE origin < mate
),
members AS (SELECT member, min(origin) AS crew_id FROM reached GROUP BY ALL),
deliveries AS (
    SELECT crew_id, count(DISTINCT shipment_id) AS parcels
    FROM {{market_scans}} JOIN members ON member = user_id
    WHERE status IN (4, 150)
    GROUP BY ALL
)
SELECT crew_id, count(DISTINCT member) AS drivers, count(*) // 2 AS links, coalesce(max(parcels), 0) AS delivered
FROM members JOIN links USING (member) LEFT JOIN deliveries USING (crew_id)
GROUP BY crew_id
