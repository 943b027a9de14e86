WITH {common},
on_city AS (SELECT city, state, SUM(sub_total) AS online_sales FROM online_registered GROUP BY city, state),
re_city AS (SELECT city, state, SUM(sub_total) AS reseller_sales FROM reseller_registered GROUP BY city, state),
gaps AS (
  SELECT n.city, n.state, n.online_sales,
         CASE WHEN r.city IS NULL THEN CAST(0 AS DECIMAL(38,4)) ELSE r.reseller_sales END AS reseller_sales
  FROM on_city n LEFT JOIN re_city r ON n.city = r.city AND n.state = r.state
  WHERE NOT EXISTS (SELECT 1 FROM top_resellers x WHERE x.city = n.city AND x.state = n.state)),
top10 AS (SELECT city, state, online_sales, reseller_sales, online_sales - reseller_sales AS market_gap
          FROM gaps ORDER BY market_gap DESC NULLS LAST, city, state LIMIT 10),
on_state AS (SELECT state, SUM(sub_total) AS online_sales FROM online_ship_to GROUP BY state),
re_state AS (SELECT state, SUM(sub_total) AS reseller_sales FROM reseller_ship_to GROUP BY state),
ranks AS (
  SELECT n.state, n.online_sales, COALESCE(r.reseller_sales, 0) AS reseller_sales
  FROM on_state n LEFT JOIN re_state r ON n.state = r.state),
or_on AS (SELECT city, SUM(sub_total) AS online_sales FROM online_ship_to WHERE state = 'Oregon' GROUP BY city),
or_re AS (SELECT city, SUM(sub_total) AS reseller_sales FROM reseller_ship_to WHERE state = 'Oregon' GROUP BY city),
oregon AS (
  SELECT n.city, n.online_sales,
         COALESCE(r.reseller_sales, 0) AS reseller_sales
  FROM or_on n LEFT JOIN or_re r ON n.city = r.city)
SELECT 'gap_top10' AS report, state, city, online_sales, reseller_sales, market_gap,
       CAST(NULL AS INTEGER) AS online_rank, CAST(NULL AS INTEGER) AS reseller_rank FROM top10
UNION ALL
SELECT 'state_rank', state, NULL, online_sales, reseller_sales, NULL,
       CAST(RANK() OVER (ORDER BY online_sales DESC NULLS LAST) AS INTEGER),
       CAST(RANK() OVER (ORDER BY reseller_sales DESC NULLS LAST) AS INTEGER) FROM ranks
UNION ALL
SELECT 'oregon_gap', 'Oregon', city, online_sales, reseller_sales, online_sales - reseller_sales, NULL, NULL FROM oregon
UNION ALL
SELECT 'maryland_online', 'Maryland', city, SUM(sub_total), NULL, NULL, NULL, NULL
FROM online_ship_to WHERE state = 'Maryland' GROUP BY city
