SELECT DISTINCT * FROM (
  SELECT 'order_customer' AS rule, 'order_header' AS table_name, sales_order_id AS row_id FROM order_header
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM sales_customer)
  UNION ALL SELECT 'order_address', 'order_header', sales_order_id FROM order_header
    WHERE ship_to_address_id IS NOT NULL AND ship_to_address_id NOT IN (SELECT address_id FROM address)
  UNION ALL SELECT 'customer_person', 'sales_customer', customer_id FROM sales_customer
    WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT business_entity_id FROM person)
  UNION ALL SELECT 'customer_store', 'sales_customer', customer_id FROM sales_customer
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT business_entity_id FROM store)
  UNION ALL SELECT 'link_entity', 'entity_address', business_entity_id FROM entity_address
    WHERE business_entity_id IS NOT NULL AND business_entity_id NOT IN (SELECT business_entity_id FROM person)
      AND business_entity_id NOT IN (SELECT business_entity_id FROM store)
  UNION ALL SELECT 'link_address', 'entity_address', business_entity_id FROM entity_address
    WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address)
  UNION ALL SELECT 'address_state', 'address', address_id FROM address
    WHERE state_province_id IS NOT NULL AND state_province_id NOT IN (SELECT state_province_id FROM state_province))
