-- The hubs and days that are forecast, with their volume then and a week earlier.
SELECT content_station_id AS station_id, forecast_date,
       count(DISTINCT shipment_id) FILTER (grass_date = forecast_date) AS actual,
       count(DISTINCT shipment_id) FILTER (grass_date = forecast_date - 7) AS last_week
FROM (SELECT *, DATE '2024-10-25' + unnest(range(7))::INTEGER AS forecast_date FROM {{market_scans}})
WHERE status IN (2, 149) AND content_station_id IS NOT NULL
GROUP BY content_station_id, forecast_date
HAVING min(grass_date) <= DATE '2024-10-24'
