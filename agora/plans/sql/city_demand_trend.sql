WITH {conformed},
months AS (
  SELECT state, city, CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(sub_total) AS online_sales
  FROM online GROUP BY ALL),
first AS (SELECT CAST(date_trunc('month', MIN(order_date)) AS DATE) AS month FROM order_header),
sums AS (
  SELECT m.*,
         (SELECT COALESCE(SUM(x.online_sales), 0) FROM months x WHERE x.state = m.state AND x.city = m.city
          AND x.month <= m.month AND x.month > m.month - INTERVAL 12 MONTH) AS last_12_months,
         CASE WHEN m.month - INTERVAL 23 MONTH >= (SELECT month FROM first) THEN
           (SELECT COALESCE(SUM(x.online_sales), 0) FROM months x WHERE x.state = m.state AND x.city = m.city
            AND x.month <= m.month - INTERVAL 12 MONTH AND x.month > m.month - INTERVAL 24 MONTH) END AS previous_12_months
  FROM months m)
SELECT *, last_12_months - previous_12_months AS change FROM sums
