WITH {eligible}, {audits}
SELECT DISTINCT * FROM (
  SELECT 'duplicate_key' AS rule, 'product' AS table_name, product_id AS row_id FROM product GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'duplicate_key', 'auction', auction_id FROM auction GROUP BY auction_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'duplicate_key', 'bid', bid_id FROM bid GROUP BY bid_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'null_required', 'product', product_id FROM product WHERE list_price IS NULL
  UNION ALL SELECT 'null_required', 'auction', auction_id FROM auction
    WHERE product_id IS NULL OR initial_bid_price IS NULL OR auction_status IS NULL OR listed_date IS NULL
  UNION ALL SELECT 'null_required', 'bid', bid_id FROM bid
    WHERE auction_id IS NULL OR customer_id IS NULL OR bid_amount IS NULL OR bid_date IS NULL
  UNION ALL SELECT 'auction_product', 'auction', auction_id FROM auction WHERE product_id NOT IN (SELECT product_id FROM e)
  UNION ALL SELECT 'auction_winner', 'auction', auction_id FROM auction
    WHERE winning_customer_id IS NOT NULL AND winning_customer_id NOT IN (SELECT customer_id FROM sales_customer)
  UNION ALL SELECT 'bid_auction', 'bid', bid_id FROM bid WHERE auction_id NOT IN (SELECT auction_id FROM auction)
  UNION ALL SELECT 'bid_customer', 'bid', bid_id FROM bid WHERE customer_id NOT IN (SELECT customer_id FROM sales_customer)
  UNION ALL SELECT rule, 'auction', auction_id FROM listing_audit
  UNION ALL SELECT rule, 'bid', bid_id FROM bid_audit
  UNION ALL SELECT 'several_active', 'product', product_id FROM auction WHERE auction_status = 'Active'
    GROUP BY product_id HAVING COUNT(DISTINCT auction_id) >= 2)
