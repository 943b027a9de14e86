WITH {eligible}, {sweep}
SELECT s.auction_id, s.product_id, s.winning_customer_id,
       (SELECT MAX(bid_amount) FROM b WHERE b.auction_id = s.auction_id) AS final_price,
       (SELECT COUNT(DISTINCT bid_id) FROM b WHERE b.auction_id = s.auction_id) AS bid_count,
       p.list_price
FROM swept s LEFT JOIN product p ON p.product_id = s.product_id
WHERE s.auction_status = 'Sold'
