WITH {common},
on_city AS (SELECT city, state, SUM(sub_total) AS online_sales FROM online_registered GROUP BY city, state),
re_city AS (SELECT city, state, SUM(sub_total) AS reseller_sales FROM reseller_registered GROUP BY city, state),
gaps AS (
  SELECT n.city, n.state, n.online_sales,
         CASE WHEN r.city IS NULL THEN CAST(0 AS DECIMAL(38,4)) ELSE r.reseller_sales END AS reseller_sales
  FROM on_city n LEFT JOIN re_city r ON n.city = r.city AND n.state = r.state
  WHERE NOT EXISTS (SELECT 1 FROM top_resellers x WHERE x.city = n.city AND x.state = n.state))
SELECT city, state, online_sales, reseller_sales, online_sales - reseller_sales AS market_gap
FROM gaps ORDER BY market_gap DESC NULLS LAST, city, state LIMIT 10
