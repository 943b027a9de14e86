SELECT DISTINCT * FROM (
  SELECT 'unknown_kind' AS rule, command_id FROM auction_command
    WHERE kind IS NULL OR kind NOT IN ('LIST', 'BID', 'CANCEL', 'CLOSE')
  UNION ALL SELECT 'missing_product', command_id FROM auction_command WHERE product_id IS NULL
  UNION ALL SELECT 'repeated_command', command_id FROM auction_command GROUP BY command_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'missing_customer', command_id FROM auction_command WHERE kind = 'BID' AND customer_id IS NULL
  UNION ALL SELECT 'negative_amount', command_id FROM auction_command WHERE amount < 0)
