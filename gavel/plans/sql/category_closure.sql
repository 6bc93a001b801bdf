WITH RECURSIVE walk(category_id, descendant_id, depth) AS (
  SELECT id, id, 0 FROM categories
  UNION
  SELECT w.category_id, c.id, w.depth + 1
  FROM walk w JOIN categories c ON c.parent_id = w.descendant_id
  WHERE w.depth < (SELECT count(*) FROM categories))
SELECT category_id, descendant_id, CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY category_id, descendant_id
