WITH {eligible},
ranked AS (
  SELECT auction_id, bid_id, customer_id, bid_amount,
         row_number() OVER (PARTITION BY auction_id ORDER BY bid_amount DESC NULLS LAST, bid_id) AS rn
  FROM b)
SELECT auction_id, bid_id, customer_id, bid_amount FROM ranked WHERE rn = 1
