-- The expiry sweep at 2025-04-01 00:00:00 UTC, shared by the reference SQL.
w AS (
  SELECT auction_id, customer_id FROM (
    SELECT auction_id, customer_id,
           row_number() OVER (PARTITION BY auction_id ORDER BY bid_amount DESC NULLS LAST, bid_id) AS rn
    FROM b) WHERE rn = 1),
swept AS (
  SELECT a.auction_id, a.product_id, a.initial_bid_price, a.expire_date,
         CASE WHEN due AND w.auction_id IS NOT NULL THEN 'Sold' WHEN due THEN 'Expired' ELSE a.auction_status END
           AS auction_status,
         a.listed_date,
         CASE WHEN due THEN TIMESTAMPTZ '2025-04-01 00:00:00+00' ELSE a.updated_date END AS updated_date,
         CASE WHEN due AND w.auction_id IS NOT NULL THEN w.customer_id ELSE a.winning_customer_id END
           AS winning_customer_id
  FROM (SELECT *, (auction_status = 'Active' AND expire_date IS NOT NULL
                   AND expire_date <= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS due FROM a) a
  LEFT JOIN w ON a.auction_id = w.auction_id)
