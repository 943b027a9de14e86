WITH {eligible}, {current}
SELECT product_id, auction_id, bid_id, customer_id, bid_amount, bid_date FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY bid_date DESC, bid_id DESC) AS rn FROM cb)
WHERE rn = 1
