WITH {common}
SELECT city, state, SUM(total_sales) AS total_city_sales FROM top_resellers GROUP BY city, state
