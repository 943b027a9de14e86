WITH {eligible}
SELECT product_id, auction_id, auction_status, winning_customer_id, expire_date
FROM a WHERE product_id IN (SELECT product_id FROM product)
