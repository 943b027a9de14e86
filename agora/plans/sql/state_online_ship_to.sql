WITH {common}
SELECT city, SUM(sub_total) AS online_sales FROM online_ship_to WHERE state = 'Maryland' GROUP BY city
