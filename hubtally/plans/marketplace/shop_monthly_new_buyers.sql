-- Each shop's buyers per month.
SELECT shopid, date_trunc('month', grass_date)::DATE AS month_start, count(DISTINCT userid) AS buyers,
       count(DISTINCT userid) FILTER (grass_date = first_here) AS new_to_shop,
       count(DISTINCT userid) FILTER (grass_date = first_anywhere) AS new_to_marketplace
FROM (
    SELECT *, min(grass_date) OVER (PARTITION BY userid, shopid) AS first_here,
           min(grass_date) OVER (PARTITION BY userid) AS first_anywhere
    FROM marketplace_facts
    WHERE is_shopid_excluded = 0 AND shopid IS NOT NULL AND userid IS NOT NULL
)
GROUP BY ALL
