WITH {eligible},
c AS (SELECT DISTINCT * FROM auction_command WHERE kind = 'LIST'),
d AS (
  SELECT c.command_id, c.product_id, c.ts, e.product_id IS NOT NULL AS eligible,
         COALESCE(c.amount, CAST(ROUND(CASE WHEN e.make_flag = false THEN 0.75 ELSE 0.5 END * e.list_price, 4)
                                 AS DECIMAL(19,4))) AS initial_bid_price,
         date_trunc('second', COALESCE(c.expire_date, c.ts + INTERVAL 7 DAY) + INTERVAL 500 MILLISECOND) AS expire_date
  FROM c LEFT JOIN e ON c.product_id = e.product_id),
cand AS (
  SELECT * FROM d WHERE eligible
    AND NOT EXISTS (SELECT 1 FROM a WHERE a.product_id = d.product_id AND a.auction_status = 'Active')),
firsts AS (
  SELECT command_id FROM (
    SELECT command_id, row_number() OVER (PARTITION BY product_id ORDER BY ts, command_id) AS rn FROM cand)
  WHERE rn = 1)
SELECT d.command_id, d.product_id, f.command_id IS NOT NULL AS accepted,
       CASE WHEN NOT d.eligible THEN 'invalid_product' WHEN f.command_id IS NULL THEN 'already_active' END AS reason,
       f.command_id AS auction_id,
       CASE WHEN f.command_id IS NOT NULL THEN d.initial_bid_price END AS initial_bid_price,
       CASE WHEN f.command_id IS NOT NULL THEN d.expire_date END AS expire_date
FROM d LEFT JOIN firsts f ON d.command_id = f.command_id
