-- The roster with previous values and change flags.
WITH sequenced AS (SELECT *, row_number() OVER (ORDER BY status_date, roster) AS position FROM driver_days AS roster)
SELECT * FROM {{sequence_change_tags}}
