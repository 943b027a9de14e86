WITH {conformed},
re AS (
  SELECT g.city, g.state, SUM(o.sub_total) AS reseller_sales
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN store s ON s.business_entity_id = c.store_id
  JOIN g ON g.address_id = o.ship_to_address_id GROUP BY ALL),
cities AS (
  SELECT n.state, n.city, SUM(n.sub_total) AS online_sales, COALESCE(ANY_VALUE(r.reseller_sales), 0) AS reseller_sales
  FROM online n LEFT JOIN re r ON r.city = n.city AND r.state = n.state GROUP BY n.state, n.city),
top AS (
  SELECT s.business_entity_id, a.city, sp.name AS state, sp.state_province_id, SUM(o.sub_total) AS total
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN store s ON s.business_entity_id = c.store_id
  JOIN (SELECT DISTINCT business_entity_id, address_id, address_type FROM entity_address) l ON l.business_entity_id = c.store_id
  JOIN address a ON a.address_id = l.address_id
  JOIN state_province sp ON sp.state_province_id = a.state_province_id AND sp.country_name = 'United States'
  GROUP BY ALL ORDER BY total DESC NULLS LAST, 1, 2, 3 LIMIT 30),
hubs AS (
  SELECT DISTINCT t.state, u.usual AS city
  FROM top t JOIN forms f ON f.state_province_id = t.state_province_id AND f.city = t.city
  JOIN usual u ON u.state_province_id = t.state_province_id AND u.same = lower(f.tidy)),
positions AS (
  SELECT sp.name AS state, lower(nfc_normalize(l.city)) AS same, latitude, longitude
  FROM city_location l JOIN state_province sp ON sp.state_province_id = l.state_province_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sp.name, lower(nfc_normalize(l.city)) ORDER BY city_id) = 1),
hub_at AS (SELECT p.* FROM hubs h JOIN positions p ON p.state = h.state AND p.same = lower(h.city)),
near AS (
  SELECT c.*, (SELECT MIN(6371 * acos(LEAST(1, sin(radians(p.latitude)) * sin(radians(h.latitude))
            + cos(radians(p.latitude)) * cos(radians(h.latitude)) * cos(radians(p.longitude - h.longitude))))) FROM hub_at h) AS nearest_hub_km
  FROM cities c JOIN positions p ON p.state = c.state AND p.same = lower(c.city)
  WHERE NOT EXISTS (SELECT 1 FROM hubs h WHERE h.state = c.state AND h.city = c.city))
SELECT state, city, online_sales, reseller_sales, online_sales - reseller_sales AS market_gap,
       ROUND(nearest_hub_km, 3) AS nearest_hub_km,
       CAST(RANK() OVER (PARTITION BY state ORDER BY online_sales DESC NULLS LAST) AS INTEGER) AS state_rank
FROM near WHERE nearest_hub_km IS NULL OR nearest_hub_km >= 80
