WITH RECURSIVE {eligible},
sold AS (
  SELECT a.*, ROUND(e.list_price, 4) AS cap FROM a LEFT JOIN e ON e.product_id = a.product_id WHERE auction_status = 'Sold'),
queue AS (
  SELECT b.*, expire_date, initial_bid_price, cap, b.customer_id IN (SELECT customer_id FROM sales_customer) AS known,
         ROW_NUMBER() OVER (PARTITION BY b.auction_id ORDER BY bid_date, bid_id) AS n
  FROM b JOIN sold ON sold.auction_id = b.auction_id),
-- One bid of every auction per step; high is the highest accepted amount.
judged AS (
  SELECT auction_id, CAST(0 AS BIGINT) AS n, CAST(NULL AS DECIMAL(19,4)) AS high, CAST(NULL AS BIGINT) AS customer_id, 0 AS refused
  FROM sold
  UNION ALL
  SELECT j.auction_id, q.n, CASE WHEN q.ok THEN LEAST(q.bid_amount, q.cap) ELSE j.high END,
         CASE WHEN q.ok THEN q.customer_id ELSE j.customer_id END, j.refused + CASE WHEN q.ok THEN 0 ELSE 1 END
  FROM judged j JOIN LATERAL (
    SELECT *, NOT COALESCE(j.high >= cap, FALSE) AND NOT COALESCE(expire_date <= bid_date, FALSE) AND bid_amount IS NOT NULL
              AND NOT COALESCE(bid_amount < COALESCE(j.high, initial_bid_price) + 0.05, FALSE) AND COALESCE(known, FALSE) AS ok
    FROM queue WHERE queue.auction_id = j.auction_id AND queue.n = j.n + 1) q ON TRUE),
due AS (SELECT * FROM judged QUALIFY ROW_NUMBER() OVER (PARTITION BY auction_id ORDER BY n DESC) = 1),
stored AS (SELECT auction_id, MAX(bid_amount) AS stored_price FROM b GROUP BY auction_id)
SELECT s.auction_id, s.product_id, s.winning_customer_id, d.customer_id AS due_customer_id, stored_price, d.high AS due_price,
       CAST(d.refused AS BIGINT) AS refused_bids
FROM sold s JOIN due d ON d.auction_id = s.auction_id LEFT JOIN stored ON stored.auction_id = s.auction_id
WHERE d.customer_id IS DISTINCT FROM s.winning_customer_id OR d.high IS DISTINCT FROM stored_price
