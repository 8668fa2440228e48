-- The tracking log with the person who made each scan.
SELECT *,
       IF(user_id = 0,
          TRY_CAST(regexp_extract(replace(operator, '[', ''), '^[\s\v]*([+-]?\d+)[\s\v]*\]', 1) AS INTEGER),
          user_id) AS operator_id
FROM tracking_log
