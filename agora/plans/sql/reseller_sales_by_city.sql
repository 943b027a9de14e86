WITH {common}
SELECT city, state, SUM(sub_total) AS reseller_sales FROM reseller_registered GROUP BY city, state
