SELECT DISTINCT * FROM (
  SELECT 'duplicate_key' AS rule, 'order_header' AS table_name, sales_order_id AS row_id FROM order_header
    GROUP BY sales_order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'duplicate_key', 'sales_customer', customer_id FROM sales_customer GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'duplicate_key', 'person', business_entity_id FROM person GROUP BY business_entity_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'duplicate_key', 'store', business_entity_id FROM store GROUP BY business_entity_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'duplicate_key', 'address', address_id FROM address GROUP BY address_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'null_required', 'order_header', sales_order_id FROM order_header WHERE sub_total IS NULL OR total_due IS NULL
  UNION ALL SELECT 'null_required', 'person', business_entity_id FROM person WHERE person_type IS NULL)
