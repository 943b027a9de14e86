WITH {common},
r AS (SELECT city, state, SUM(sub_total) AS registered_sales FROM reseller_registered GROUP BY city, state),
s AS (SELECT city, state, SUM(sub_total) AS ship_to_sales FROM reseller_ship_to GROUP BY city, state)
SELECT COALESCE(r.city, s.city) AS city, COALESCE(r.state, s.state) AS state,
       r.registered_sales, s.ship_to_sales,
       COALESCE(r.registered_sales, 0) - COALESCE(s.ship_to_sales, 0) AS difference
FROM r FULL OUTER JOIN s ON r.city = s.city AND r.state = s.state
