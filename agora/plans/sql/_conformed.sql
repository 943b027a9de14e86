-- Shared views of the reports on conformed addresses: one spelling per city.
forms AS (
  SELECT *, trim(regexp_replace(nfc_normalize(city), '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS tidy FROM address),
votes AS (SELECT state_province_id, lower(tidy) AS same, tidy, COUNT(*) AS n FROM forms GROUP BY ALL),
usual AS (
  SELECT state_province_id, same, tidy AS usual FROM votes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY state_province_id, same ORDER BY n DESC, tidy) = 1),
conformed AS (
  SELECT f.address_id, f.address_line1, f.address_line2, COALESCE(u.usual, f.city) AS city, f.state_province_id, f.postal_code
  FROM forms f LEFT JOIN usual u ON u.state_province_id = f.state_province_id AND u.same = lower(f.tidy)),
o AS (SELECT DISTINCT sales_order_id, customer_id, ship_to_address_id, online_order_flag, sub_total, order_date FROM order_header),
g AS (SELECT a.address_id, a.city, sp.name AS state
      FROM conformed a JOIN state_province sp ON a.state_province_id = sp.state_province_id
      WHERE sp.country_name = 'United States'),
online AS (
  SELECT g.city, g.state, o.sub_total, o.order_date
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN person p ON p.business_entity_id = c.person_id AND p.person_type = 'IN'
  JOIN g ON g.address_id = o.ship_to_address_id
  WHERE o.online_order_flag)
