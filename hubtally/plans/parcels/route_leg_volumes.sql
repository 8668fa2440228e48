-- The legs of each parcel's longest valid path.
WITH paths AS (
    SELECT shipment_id, log_id,
           [TRY_CAST(regexp_extract(piece, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)::BIGINT
            FOR piece IN string_split(translate(order_path, '[]', ''), ',')] AS stops
    FROM {{market_scans}}
    WHERE shipment_id IS NOT NULL
),
routes AS (
    SELECT DISTINCT ON (shipment_id) *
    FROM paths
    WHERE list_count(stops) = len(stops)
    ORDER BY len(stops) DESC, log_id DESC
)
SELECT from_station_id, to_station_id, count(*) AS traversals, count(DISTINCT shipment_id) AS parcels
FROM (SELECT shipment_id, unnest(stops) AS from_station_id, unnest(stops[2:]) AS to_station_id FROM routes)
WHERE from_station_id <> to_station_id
GROUP BY ALL
