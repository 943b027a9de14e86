WITH {common}
SELECT DISTINCT city, state FROM top_resellers
