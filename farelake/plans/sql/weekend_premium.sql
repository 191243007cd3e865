-- Does leaving at the weekend cost more? Per route, the median fare of departures
-- from Friday to Sunday beside that of other days, for routes seen often on both.
SELECT route,
       count_if(weekend) AS weekend_fares,
       percentile_approx(price, 0.5) FILTER (WHERE weekend) AS weekend_median,
       percentile_approx(price, 0.5) FILTER (WHERE NOT weekend) AS weekday_median
FROM (SELECT route, price, dayofweek(depart_date) IN (1, 6, 7) AS weekend FROM fct_price_observations)
GROUP BY route
HAVING count_if(weekend) >= 5 AND count_if(NOT weekend) >= 5
ORDER BY weekend_median / weekday_median DESC, route
