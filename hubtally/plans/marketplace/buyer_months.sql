-- The months in which each buyer ordered, with the first of them.
SELECT DISTINCT userid, date_trunc('month', make_timestamp((create_time + 28800) * 1000000))::DATE AS month_start,
       min(month_start) OVER (PARTITION BY userid) AS cohort_month
FROM {{all_orders_union}}
WHERE userid IS NOT NULL AND create_time IS NOT NULL
