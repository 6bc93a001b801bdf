SELECT id AS product_id, created_at,
       coalesce(created_at > TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 60 MINUTE, false) AS is_new
FROM products
