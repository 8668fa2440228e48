-- The latest version of each delivery order.
SELECT *
FROM delivery_orders
QUALIFY row_number() OVER (
    PARTITION BY shipment_id, grass_region, tz_type
    ORDER BY mtime DESC NULLS LAST, dest_station_id DESC NULLS LAST, chargeable_weight DESC NULLS LAST,
             bulky_type DESC NULLS LAST, channel_id DESC NULLS LAST, cod_amount DESC NULLS LAST, ctime DESC NULLS LAST
) = 1
