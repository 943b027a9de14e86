-- Eligible products, shared by the auction reference SQL.
e AS (SELECT * FROM product WHERE sell_end_date IS NULL AND discontinued_date IS NULL AND list_price > 0),
a AS (SELECT DISTINCT * FROM auction),
b AS (SELECT DISTINCT * FROM bid)
