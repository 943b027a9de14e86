SELECT product_id, COUNT(DISTINCT auction_id) AS active_auctions
FROM auction WHERE auction_status = 'Active' GROUP BY product_id HAVING COUNT(DISTINCT auction_id) >= 2
