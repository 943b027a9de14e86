WITH {common}
SELECT store_id, store_name, city, state, total_sales FROM top_resellers
