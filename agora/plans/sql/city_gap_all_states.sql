WITH {common},
on_city AS (SELECT city, state, SUM(sub_total) AS online_sales FROM online_ship_to GROUP BY city, state),
re_city AS (SELECT city, state, SUM(sub_total) AS reseller_sales FROM reseller_ship_to GROUP BY city, state)
SELECT n.state, n.city, n.online_sales,
       COALESCE(r.reseller_sales, 0) AS reseller_sales,
       n.online_sales - COALESCE(r.reseller_sales, 0) AS market_gap
FROM on_city n LEFT JOIN re_city r ON n.city = r.city AND n.state = r.state
