-- The users in good standing in each daily reload.
SELECT DISTINCT grass_date AS snapshot_date, user_id AS userid FROM user_snapshots WHERE status = 1
