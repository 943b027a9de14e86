WITH {common}
SELECT 'online' AS channel, 'registered' AS attribution, CAST(NULL AS BIGINT) AS store_id,
       CAST(NULL AS VARCHAR) AS store_name, city, state, SUM(sub_total) AS sales
FROM online_registered GROUP BY city, state
UNION ALL
SELECT 'online', 'ship_to', NULL, NULL, city, state, SUM(sub_total) FROM online_ship_to GROUP BY city, state
UNION ALL
SELECT 'reseller', 'registered', store_id, store_name, city, state, SUM(sub_total)
FROM reseller_registered GROUP BY store_id, store_name, city, state
UNION ALL
SELECT 'reseller', 'ship_to', store_id, store_name, city, state, SUM(sub_total)
FROM reseller_ship_to GROUP BY store_id, store_name, city, state
