-- Selling, new and returning shops per day.
WITH days AS (
    SELECT DISTINCT shopid, grass_date
    FROM marketplace_facts
    WHERE is_shopid_excluded = 0 AND shopid IS NOT NULL
)
SELECT today.grass_date, count(*) AS sellers, count(*) FILTER (earlier.grass_date IS NULL) AS new_sellers,
       count(*) FILTER (today.grass_date - earlier.grass_date > 30) AS reactivated_sellers,
       (SELECT count(DISTINCT shopid) FROM days WHERE days.grass_date <= today.grass_date) AS sellers_to_date
FROM days AS today ASOF LEFT JOIN days AS earlier
     ON earlier.shopid = today.shopid AND today.grass_date > earlier.grass_date
GROUP BY today.grass_date
