-- Members, joiners and leavers per agency and week.
WITH members AS (
    SELECT DISTINCT date_trunc('week', status_date)::DATE AS week_start, trim(agency, ' ') AS agency, driver_id
    FROM driver_days
    WHERE driver_id IS NOT NULL AND status_date IS NOT NULL AND agency IS NOT NULL
)
SELECT week_start, agency, count(is_in) AS headcount,
       count(*) FILTER (was_in IS NULL) AS joiners, count(*) FILTER (is_in IS NULL) AS leavers
FROM (SELECT *, true AS is_in FROM members)
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start), true AS was_in FROM members)
     USING (week_start, agency, driver_id)
WHERE week_start <= (SELECT max(week_start) FROM members)
GROUP BY ALL
