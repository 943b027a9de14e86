-- Listing and bid audits, shared by the reference SQL.
listing_audit AS (
  SELECT 'nonpositive_price' AS rule, auction_id FROM a WHERE initial_bid_price <= 0
  UNION ALL
  SELECT 'cap_below_first_bid', a.auction_id FROM a JOIN e ON a.product_id = e.product_id
    WHERE e.list_price * 1.0 < a.initial_bid_price + 0.05
  UNION ALL
  SELECT 'unknown_status', auction_id FROM a
    WHERE auction_status IS NULL OR auction_status NOT IN ('Active', 'Sold', 'Expired', 'Cancelled')),
bj AS (
  SELECT b.*, a.initial_bid_price, a.expire_date, e.list_price * 1.0 AS cap,
         MAX(b.bid_amount) OVER (PARTITION BY b.auction_id ORDER BY b.bid_date, b.bid_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_high
  FROM b JOIN a ON a.auction_id = b.auction_id LEFT JOIN e ON e.product_id = a.product_id),
bid_audit AS (
  SELECT 'below_minimum' AS rule, bid_id FROM bj
    WHERE bid_amount IS NOT NULL AND bid_amount < COALESCE(earlier_high, initial_bid_price) + 0.05
  UNION ALL SELECT 'above_cap', bid_id FROM bj WHERE bid_amount IS NOT NULL AND bid_amount > cap
  UNION ALL SELECT 'after_cap', bid_id FROM bj WHERE bid_amount IS NOT NULL AND earlier_high >= cap
  UNION ALL SELECT 'after_expiry', bid_id FROM bj WHERE expire_date IS NOT NULL AND bid_date >= expire_date)
