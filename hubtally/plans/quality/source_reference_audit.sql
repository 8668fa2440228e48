-- Null and dangling values of each link between tables.
WITH uses AS (
    SELECT 'scan_order' AS link, shipment_id AS value,
           shipment_id IN (SELECT shipment_id FROM delivery_orders) AS is_found
    FROM tracking_log
    UNION ALL SELECT 'scan_driver', user_id::VARCHAR, user_id IN (SELECT driver_id FROM driver_list) FROM tracking_log
    UNION ALL SELECT 'scan_station', content_station_id::VARCHAR,
           content_station_id IN (SELECT station_id FROM station_lookup)
    FROM tracking_log
    UNION ALL SELECT 'order_station', dest_station_id::VARCHAR,
           dest_station_id IN (SELECT station_id FROM station_lookup)
    FROM delivery_orders
    UNION ALL SELECT 'transfer_driver', driver_id::VARCHAR, driver_id IN (SELECT driver_id FROM driver_list)
    FROM agency_transfers
    UNION ALL SELECT 'purchase_user', userid::VARCHAR, userid IN (SELECT user_id FROM user_snapshots)
    FROM marketplace_facts
    UNION ALL SELECT 'active_user', user_id::VARCHAR, user_id IN (SELECT user_id FROM user_snapshots) FROM active_users
)
SELECT audited.link, count(uses.link) AS row_count, count(uses.link) - count(value) AS null_rows,
       count(value) FILTER (is_found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT value) FILTER (is_found IS NOT TRUE) AS orphan_values
FROM unnest(['scan_order', 'scan_driver', 'scan_station', 'order_station', 'transfer_driver', 'purchase_user',
             'active_user']) AS audited(link)
LEFT JOIN uses ON uses.link = audited.link
GROUP BY audited.link
