WITH live AS (SELECT id, category_id FROM products WHERE status = 'ACTIVE'),
pairs AS (
  SELECT p.id AS product_id, l.id AS related_id,
         row_number() OVER (PARTITION BY p.id ORDER BY l.id) AS rk
  FROM products p JOIN live l ON l.category_id IS NOT DISTINCT FROM p.category_id AND l.id <> p.id),
img AS (SELECT product_id, arg_min(url, id) AS url FROM product_images WHERE is_primary AND product_id IS NOT NULL GROUP BY product_id)
SELECT pairs.product_id, pairs.related_id, CAST(pairs.rk AS INTEGER) AS rank, img.url AS image_url
FROM pairs LEFT JOIN img ON img.product_id = pairs.related_id
WHERE pairs.rk <= 5
