WITH RECURSIVE walk(category_id, descendant_id, depth) AS (
  SELECT id, id, 0 FROM categories WHERE id = 1
  UNION
  SELECT w.category_id, c.id, w.depth + 1
  FROM walk w JOIN categories c ON c.parent_id = w.descendant_id
  WHERE w.depth < (SELECT count(*) FROM categories)),
live AS (SELECT p.* FROM products p WHERE p.status = 'ACTIVE'
         AND p.category_id IN (SELECT descendant_id FROM walk)),
n AS (SELECT id, current_price, row_number() OVER (ORDER BY current_price ASC NULLS LAST, id ASC) AS pos FROM live)
SELECT id AS product_id, CAST(pos AS INTEGER) AS position, CAST(ceil(pos / 10) AS INTEGER) AS page, current_price,
       (SELECT count(*) FROM live) AS total, CAST(ceil((SELECT count(*) FROM live) / 10) AS BIGINT) AS last_page
FROM n
