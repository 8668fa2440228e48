-- The groups of driver ids connected by shared names or licences.
WITH RECURSIVE
marks AS (
    SELECT DISTINCT driver_id, kind, text
    FROM {{folded_drivers}} UNPIVOT (text FOR kind IN (name, licence))
    WHERE text NOT IN ('', 'n/a')
),
links AS (SELECT one.driver_id, other.driver_id AS mate FROM marks AS one JOIN marks AS other USING (kind, text)),
reached AS (
    SELECT DISTINCT driver_id, driver_id AS origin FROM driver_list WHERE driver_id IS NOT NULL
    UNION
    SELECT mate, origin FROM reached JOIN links USING (driver_id) WHERE origin < mate
)
SELECT driver_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY driver_id
