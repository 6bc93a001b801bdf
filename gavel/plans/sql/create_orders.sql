WITH a AS (
  SELECT id AS product_id, winner_id, seller_id, current_price FROM products
  WHERE winner_id IS NOT NULL AND seller_id IS NOT NULL AND current_price IS NOT NULL
    AND (status = 'SOLD' OR (status = 'ACTIVE' AND end_time < TIMESTAMPTZ '2026-11-01 00:00:00+00'))),
o AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS rn FROM auction_orders)
SELECT a.product_id, o.id IS NULL AS created, o.id AS order_id,
       coalesce(o.buyer_id, a.winner_id) AS buyer_id,
       CASE WHEN o.id IS NULL THEN a.seller_id ELSE o.seller_id END AS seller_id,
       CASE WHEN o.id IS NULL THEN a.current_price ELSE o.amount END AS amount,
       CASE WHEN o.id IS NULL THEN 'UNPAID' ELSE o.payment_status END AS payment_status,
       CASE WHEN o.id IS NULL THEN 'PENDING' ELSE o.status END AS status
FROM a LEFT JOIN o ON o.product_id = a.product_id AND o.rn = 1
