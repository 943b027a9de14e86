WITH {common},
us_orders AS (
  SELECT o.* FROM o
  WHERE o.sales_person_id IS NOT NULL
    AND o.territory_id IN (SELECT territory_id FROM sales_territory WHERE country_region_code = 'US'))
SELECT a.city, SUM(u.total_due) AS total_by_city
FROM us_orders u
JOIN store s ON s.sales_person_id = u.sales_person_id
JOIN l ON l.business_entity_id = s.business_entity_id
JOIN address a ON a.address_id = l.address_id
GROUP BY a.city, a.state_province_id
ORDER BY total_by_city DESC NULLS LAST, a.city, a.state_province_id
LIMIT 30
