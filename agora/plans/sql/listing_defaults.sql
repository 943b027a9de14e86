WITH {eligible},
c AS (SELECT DISTINCT * FROM auction_command WHERE kind = 'LIST')
SELECT c.command_id, c.product_id,
       COALESCE(c.amount, CAST(ROUND(CASE WHEN e.make_flag = false THEN 0.75 ELSE 0.5 END * e.list_price, 4)
                               AS DECIMAL(19,4))) AS initial_bid_price,
       date_trunc('second', COALESCE(c.expire_date, c.ts + INTERVAL 7 DAY) + INTERVAL 500 MILLISECOND) AS expire_date,
       c.ts AS listed_date
FROM c LEFT JOIN e ON c.product_id = e.product_id
