-- Example ad-hoc question over the registered views: for each route, how
-- does the cheapest fare first seen on its latest summary day compare with
-- the route's typical cheapest daily fare, and how much of its recent
-- volume is nonstop?
WITH recent AS (
    SELECT route, pull_date, min_price, observations, nonstop_observations,
           row_number() OVER (PARTITION BY route ORDER BY pull_date DESC) AS age
    FROM route_daily_summary
),
typical AS (
    SELECT route, percentile_approx(min_price, 0.5) AS median_daily_min
    FROM route_daily_summary
    GROUP BY route
)
SELECT r.route,
       r.pull_date AS latest_pull_date,
       r.min_price AS latest_min_price,
       t.median_daily_min,
       r.min_price - t.median_daily_min AS vs_typical,
       r.nonstop_observations / r.observations AS nonstop_share
FROM recent r JOIN typical t USING (route)
WHERE r.age = 1
ORDER BY vs_typical ASC NULLS LAST, route
