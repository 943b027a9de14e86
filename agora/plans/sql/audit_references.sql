WITH {eligible}
SELECT DISTINCT * FROM (
  SELECT 'auction_product' AS rule, 'auction' AS table_name, auction_id AS row_id FROM auction
    WHERE product_id NOT IN (SELECT product_id FROM e)
  UNION ALL SELECT 'auction_winner', 'auction', auction_id FROM auction
    WHERE winning_customer_id IS NOT NULL AND winning_customer_id NOT IN (SELECT customer_id FROM sales_customer)
  UNION ALL SELECT 'bid_auction', 'bid', bid_id FROM bid WHERE auction_id NOT IN (SELECT auction_id FROM auction)
  UNION ALL SELECT 'bid_customer', 'bid', bid_id FROM bid WHERE customer_id NOT IN (SELECT customer_id FROM sales_customer))
