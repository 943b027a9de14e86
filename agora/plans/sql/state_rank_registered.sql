WITH {common},
on_state AS (SELECT state, SUM(sub_total) AS online_sales FROM online_registered GROUP BY state),
re_state AS (SELECT state, SUM(sub_total) AS reseller_sales FROM reseller_registered GROUP BY state),
s AS (SELECT n.state, n.online_sales, r.reseller_sales
      FROM on_state n LEFT JOIN re_state r ON n.state = r.state)
SELECT state, online_sales, reseller_sales,
       CAST(RANK() OVER (ORDER BY online_sales DESC NULLS LAST) AS INTEGER) AS online_rank,
       CAST(RANK() OVER (ORDER BY reseller_sales DESC NULLS LAST) AS INTEGER) AS reseller_rank
FROM s
