-- Each month's buyers by what they did before.
WITH months AS {{buyer_months}},
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months
),
buyers AS (
    SELECT *
    FROM months
    FULL JOIN (SELECT userid, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS bought_before FROM months)
         USING (userid, month_start)
)
SELECT month_start, count(cohort_month) AS buyers, count(*) FILTER (cohort_month = month_start) AS new_buyers,
       count(cohort_month) FILTER (bought_before) AS retained_buyers,
       count(*) FILTER (cohort_month < month_start AND bought_before IS NULL) AS returning_buyers,
       count(*) FILTER (cohort_month IS NULL AND bought_before) AS lapsed_buyers
FROM calendar LEFT JOIN buyers USING (month_start)
GROUP BY month_start
