-- The users in good standing on the day before the default as-of date.
SELECT userid FROM {{good_accounts}} WHERE snapshot_date = DATE '2022-03-31'
