-- Each product's current auction: its largest Active auction_id.
cur AS (SELECT product_id, MAX(auction_id) AS auction_id FROM a WHERE auction_status = 'Active' GROUP BY product_id),
cb AS (SELECT cur.product_id, b.auction_id, b.bid_id, b.customer_id, b.bid_amount, b.bid_date
       FROM b JOIN cur ON b.auction_id = cur.auction_id)
