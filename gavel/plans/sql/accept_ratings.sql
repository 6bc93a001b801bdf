WITH f AS (
  SELECT f.id, f.product_id, f.from_user_id, f.created_at, p.id AS pid, p.seller_id, p.winner_id,
         coalesce(f.from_user_id = p.winner_id, false) AS is_w, coalesce(f.from_user_id = p.seller_id, false) AS is_s
  FROM feedbacks f LEFT JOIN products p ON p.id = f.product_id),
b AS (
  SELECT *, CASE WHEN pid IS NULL THEN 'PRODUCT_NOT_FOUND'
                 WHEN is_w AND seller_id IS NULL THEN 'NO_SELLER'
                 WHEN NOT is_w AND is_s AND winner_id IS NULL THEN 'NO_WINNER'
                 WHEN NOT is_w AND NOT is_s THEN 'NOT_PARTY' END AS base,
            CASE WHEN is_w THEN seller_id WHEN is_s THEN winner_id END AS target_id
  FROM f),
r AS (
  SELECT *, row_number() OVER (PARTITION BY from_user_id, product_id
                               ORDER BY base IS NOT NULL, created_at ASC NULLS FIRST, id) AS rk
  FROM b)
SELECT id AS feedback_id, product_id, from_user_id, target_id,
       (base IS NULL AND rk = 1) AS accepted,
       CASE WHEN base IS NOT NULL THEN base WHEN rk > 1 THEN 'ALREADY_RATED' END AS reason
FROM r
