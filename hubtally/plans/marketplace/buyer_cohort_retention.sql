-- The members of each cohort who order in each later month.
WITH months AS {{buyer_months}}
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since, count(*) AS buyers,
       cohort_size, count(*) / cohort_size AS retention
FROM months JOIN (SELECT cohort_month, count(DISTINCT userid) AS cohort_size FROM months GROUP BY ALL)
     USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
