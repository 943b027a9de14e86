WITH {common}
SELECT city, SUM(sub_total) AS online_sales FROM online_registered WHERE state = 'Maryland' GROUP BY city
