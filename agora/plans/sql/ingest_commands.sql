SELECT DISTINCT * FROM auction_command
WHERE kind IN ('LIST', 'BID', 'CANCEL', 'CLOSE') AND product_id IS NOT NULL
