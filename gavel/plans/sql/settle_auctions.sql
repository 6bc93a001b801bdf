WITH s AS (
  SELECT id AS product_id, status,
         CASE WHEN status = 'ACTIVE' AND end_time < TIMESTAMPTZ '2026-11-01 00:00:00+00' AND winner_id IS NOT NULL THEN 'SOLD'
              WHEN status = 'ACTIVE' AND end_time < TIMESTAMPTZ '2026-11-01 00:00:00+00' THEN 'EXPIRED'
              ELSE status END AS new_status
  FROM products)
SELECT product_id, status, new_status, new_status IS DISTINCT FROM status AS changed FROM s
