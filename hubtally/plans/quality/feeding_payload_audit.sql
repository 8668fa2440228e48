-- Feeding scans per day and state of their payload.
WITH judged AS (
    SELECT DISTINCT log_id, grass_date, CASE
        WHEN coalesce(content, '') = '' THEN 'empty'
        WHEN NOT json_valid(content) THEN 'malformed'
        WHEN json_type(content) <> 'OBJECT' THEN 'malformed'
        WHEN (content ->> '$.pre_driver_id') IS NULL THEN 'no_value'
        WHEN feeder_id IS NULL THEN 'not_integer'
        WHEN feeder_id IN (SELECT driver_id FROM driver_list) THEN 'ok'
        ELSE 'unknown_driver' END AS payload_state
    FROM {{scan_payloads}}
)
SELECT grass_date, payload_state, count(*) AS scans, min(log_id) AS first_log_id FROM judged GROUP BY ALL
