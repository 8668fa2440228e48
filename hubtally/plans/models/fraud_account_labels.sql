-- The accounts that the fraud model scores, with their label and split.
SELECT userid AS user_id, min(is_fraud) AS is_fraud, (userid % 5 = 0)::INTEGER AS is_test
FROM {{user_snapshot_yesterday}}
GROUP BY userid
