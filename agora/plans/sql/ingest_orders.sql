SELECT DISTINCT * FROM order_header
WHERE customer_id IN (SELECT customer_id FROM sales_customer)
  AND ship_to_address_id IN (SELECT address_id FROM address)
  AND sub_total IS NOT NULL
