SELECT (SELECT count(*) FROM users) AS total_users,
       (SELECT count(*) FROM users WHERE created_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 7 DAY) AS new_users_7d,
       (SELECT count(*) FROM products) AS total_auctions,
       (SELECT count(*) FROM products WHERE created_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 7 DAY) AS new_auctions_7d,
       (SELECT CAST(coalesce(sum(current_price), 0) AS DECIMAL(25,2)) FROM products WHERE status = 'SOLD') AS total_gmv
