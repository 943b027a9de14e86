WITH {common}
SELECT city, state, SUM(sub_total) AS online_sales FROM online_registered GROUP BY city, state
