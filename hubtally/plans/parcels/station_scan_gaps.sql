-- The unusually long silences of each station.
WITH gaps AS (
    SELECT content_station_id AS station_id, ctime AS gap_start,
           lead(ctime) OVER (PARTITION BY content_station_id ORDER BY ctime) AS gap_end,
           gap_end - gap_start AS gap_seconds
    FROM (SELECT DISTINCT content_station_id, ctime FROM {{market_scans}})
    WHERE content_station_id IS NOT NULL AND ctime IS NOT NULL
)
SELECT *
FROM gaps
WINDOW station AS (PARTITION BY station_id)
QUALIFY gap_seconds > 600 AND gap_seconds * count(gap_seconds) OVER station > 5 * sum(gap_seconds) OVER station
