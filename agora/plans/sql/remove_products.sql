WITH {eligible},
c AS (SELECT DISTINCT * FROM auction_command WHERE kind = 'CANCEL' AND product_id IS NOT NULL),
firsts AS (
  SELECT product_id, ts FROM (
    SELECT product_id, ts, row_number() OVER (PARTITION BY product_id ORDER BY ts, command_id) AS rn FROM c)
  WHERE rn = 1)
SELECT a.auction_id, a.product_id, a.initial_bid_price, a.expire_date,
       CASE WHEN a.auction_status = 'Active' AND f.ts IS NOT NULL THEN 'Cancelled' ELSE a.auction_status END
         AS auction_status,
       a.listed_date,
       CASE WHEN a.auction_status = 'Active' AND f.ts IS NOT NULL THEN f.ts ELSE a.updated_date END AS updated_date,
       a.winning_customer_id
FROM a LEFT JOIN firsts f ON a.product_id = f.product_id
