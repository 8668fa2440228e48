-- The feeding scans with the two drivers named in their payloads.
SELECT * EXCLUDE (body, whole_number),
       TRY_CAST(regexp_extract(body ->> '$.pre_driver_id', whole_number, 1) AS INTEGER)::BIGINT AS feeder_id,
       TRY_CAST(regexp_extract(body ->> '$.driver_id', whole_number, 1) AS INTEGER)::BIGINT AS rider_id
FROM (
    SELECT *, IF(json_valid(content), content, NULL) AS body, '^[\s\v]*([+-]?\d+)[\s\v]*$' AS whole_number
    FROM tracking_log
    WHERE status IN (50, 137)
)
