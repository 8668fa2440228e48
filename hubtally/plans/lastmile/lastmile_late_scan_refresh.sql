-- The productivity table, marking the rows that it didn't hold when the period closed.
WITH on_time AS (SELECT * FROM tracking_log WHERE ingest_time < TIMESTAMP '2024-10-16'),
     at_close AS (WITH tracking_log AS (SELECT * FROM on_time) SELECT * FROM {{lastmile_productivity_report}}),
     latest AS {{lastmile_productivity_report}}
SELECT *, 0 AS is_restated FROM (SELECT * FROM latest INTERSECT SELECT * FROM at_close)
UNION ALL
SELECT *, 1 FROM (SELECT * FROM latest EXCEPT SELECT * FROM at_close)
