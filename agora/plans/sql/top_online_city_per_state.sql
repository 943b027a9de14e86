WITH {common},
on_city AS (SELECT city, state, SUM(sub_total) AS online_sales FROM online_ship_to GROUP BY city, state)
SELECT state, city, online_sales FROM on_city c
WHERE online_sales = (SELECT MAX(online_sales) FROM on_city m WHERE m.state = c.state)
