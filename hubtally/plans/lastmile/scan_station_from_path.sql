-- Each scan's station, from its column or else from the end of its path.
SELECT DISTINCT log_id,
       coalesce(content_station_id, TRY_CAST(last_piece AS INTEGER)) AS station_id,
       CASE WHEN content_station_id IS NOT NULL THEN 'column' WHEN station_id IS NULL THEN 'none'
            ELSE 'path' END AS found_in
FROM (
    SELECT *, regexp_extract(translate(order_path, '[]', ''), '(?:^|,)[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS last_piece
    FROM tracking_log
)
