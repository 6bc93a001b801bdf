SELECT product_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_bidders, count(DISTINCT seq) AS commands
FROM bid_commands
GROUP BY product_id
