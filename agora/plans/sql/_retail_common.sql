-- Shared views of the retail reference SQL: orders once per id, links once
-- per distinct row, United States addresses, and the four channel placements.
o AS (SELECT DISTINCT sales_order_id, customer_id, ship_to_address_id, online_order_flag,
             sub_total, total_due, territory_id, sales_person_id FROM order_header),
l AS (SELECT DISTINCT business_entity_id, address_id, address_type FROM entity_address),
g AS (SELECT a.address_id, a.city, sp.name AS state
      FROM address a JOIN state_province sp ON a.state_province_id = sp.state_province_id
      WHERE sp.country_name = 'United States'),
online_registered AS (
  SELECT g.city, g.state, o.sub_total
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN person p ON p.business_entity_id = c.person_id AND p.person_type = 'IN'
  JOIN l ON l.business_entity_id = c.person_id
  JOIN g ON g.address_id = l.address_id),
reseller_registered AS (
  SELECT s.business_entity_id AS store_id, s.name AS store_name, g.city, g.state, o.sub_total
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN store s ON s.business_entity_id = c.store_id
  JOIN l ON l.business_entity_id = c.store_id
  JOIN g ON g.address_id = l.address_id),
online_ship_to AS (
  SELECT g.city, g.state, o.sub_total
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN person p ON p.business_entity_id = c.person_id AND p.person_type = 'IN'
  JOIN g ON g.address_id = o.ship_to_address_id
  WHERE o.online_order_flag),
reseller_ship_to AS (
  SELECT s.business_entity_id AS store_id, s.name AS store_name, g.city, g.state, o.sub_total
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN store s ON s.business_entity_id = c.store_id
  JOIN g ON g.address_id = o.ship_to_address_id),
top_resellers AS (
  SELECT store_id, store_name, city, state, SUM(sub_total) AS total_sales
  FROM reseller_registered GROUP BY store_id, store_name, city, state
  ORDER BY total_sales DESC NULLS LAST, store_id, city, state LIMIT 30)
