-- New buyers per day of first order, by how near a purchase comes to that order.
WITH newcomers AS (
    SELECT make_timestamp((first_order_time + 28800) * 1000000)::DATE AS order_date, userid,
           min(abs(create_micros - first_order_time * 1000000)) AS distance
    FROM {{first_order_merge}}
    JOIN {{counted_accounts}} USING (userid)
    LEFT JOIN {{purchases_first_order_marked}} USING (userid)
    GROUP BY ALL
)
SELECT order_date, count(*) AS new_buyers, count(*) FILTER (distance = 0) AS recognised,
       count(*) FILTER (distance BETWEEN 1 AND 999999) AS off_by_fraction,
       new_buyers - recognised - off_by_fraction AS without_purchase
FROM newcomers
WHERE order_date >= DATE '2022-01-01'
GROUP BY order_date
