WITH {eligible},
cur AS (
  SELECT a.auction_id, a.product_id,
         COALESCE((SELECT MAX(bid_amount) FROM bid WHERE bid.auction_id = a.auction_id), a.initial_bid_price) AS p
  FROM a WHERE a.auction_status = 'Active')
SELECT cur.auction_id, cur.product_id, cur.p AS current_price, cur.p + 0.05 AS min_next_bid,
       CAST(ROUND(e.list_price * 1.0, 4) AS DECIMAL(19,4)) AS cap
FROM cur LEFT JOIN e ON cur.product_id = e.product_id
