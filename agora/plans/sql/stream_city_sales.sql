WITH {common},
on_c AS (SELECT city, state, SUM(sub_total) AS s, COUNT(*) AS n FROM online_ship_to GROUP BY city, state),
re_c AS (SELECT city, state, SUM(sub_total) AS s, COUNT(*) AS n FROM reseller_ship_to GROUP BY city, state)
SELECT COALESCE(o.city, r.city) AS city, COALESCE(o.state, r.state) AS state,
       CASE WHEN o.n IS NULL THEN CAST(0 AS DECIMAL(38,4)) ELSE o.s END AS online_sales,
       COALESCE(r.s, 0) AS reseller_sales
FROM on_c o FULL OUTER JOIN re_c r ON o.city = r.city AND o.state = r.state
