-- Distinct visitors of the 1, 7 and 30 days up to each day.
WITH visits AS (
    SELECT DISTINCT grass_date AS seen, userid
    FROM active_users JOIN {{counted_accounts}} ON userid = user_id
),
days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS grass_date FROM visits)
SELECT grass_date, count(DISTINCT userid) FILTER (seen = grass_date) AS a1,
       count(DISTINCT userid) FILTER (seen > grass_date - 7) AS a7, count(DISTINCT userid) AS a30,
       a1 / nullif(a30, 0) AS stickiness
FROM days LEFT JOIN visits ON seen BETWEEN grass_date - 29 AND grass_date
GROUP BY grass_date
