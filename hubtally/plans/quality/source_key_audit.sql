-- How far each table's expected key identifies its rows.
WITH keys AS (
    SELECT 'tracking_log' AS table_name, log_id IS NULL AS is_blank, count(*) AS size, count(DISTINCT t) AS variants
    FROM tracking_log AS t GROUP BY log_id
    UNION ALL SELECT 'delivery_orders', (shipment_id || grass_region || tz_type) IS NULL, count(*), count(DISTINCT t)
    FROM delivery_orders AS t GROUP BY shipment_id, grass_region, tz_type
    UNION ALL SELECT 'driver_list', driver_id IS NULL, count(*), count(DISTINCT t)
    FROM driver_list AS t GROUP BY driver_id
    UNION ALL SELECT 'station_lookup', station_id IS NULL, count(*), count(DISTINCT t)
    FROM station_lookup AS t GROUP BY station_id
    UNION ALL SELECT 'agency_transfers', driver_id IS NULL OR transfer_date IS NULL, count(*), count(DISTINCT t)
    FROM agency_transfers AS t GROUP BY driver_id, transfer_date
    UNION ALL SELECT 'driver_days', driver_id IS NULL OR status_date IS NULL, count(*), count(DISTINCT t)
    FROM driver_days AS t GROUP BY driver_id, status_date
    UNION ALL SELECT 'user_snapshots', user_id IS NULL OR grass_date IS NULL, count(*), count(DISTINCT t)
    FROM user_snapshots AS t GROUP BY user_id, grass_date
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count, sum(IF(is_blank, size, 0))::BIGINT AS null_key_rows,
       count(*) FILTER (NOT is_blank) AS key_count, count(*) FILTER (NOT is_blank AND size > 1) AS repeated_keys,
       count(*) FILTER (NOT is_blank AND variants > 1) AS conflicting_keys,
       max(IF(NOT is_blank, size, 0)) AS max_rows_per_key
FROM unnest(['tracking_log', 'delivery_orders', 'driver_list', 'station_lookup', 'agency_transfers', 'driver_days',
             'user_snapshots']) AS audited(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
