WITH RECURSIVE walk(category_id, descendant_id, depth) AS (
  SELECT id, id, 0 FROM categories
  UNION
  SELECT w.category_id, c.id, w.depth + 1
  FROM walk w JOIN categories c ON c.parent_id = w.descendant_id
  WHERE w.depth < (SELECT count(*) FROM categories)),
pairs AS (SELECT DISTINCT category_id, descendant_id FROM walk),
t AS (SELECT pairs.category_id, count(p.id) AS total
      FROM pairs JOIN products p ON p.category_id = pairs.descendant_id AND p.status = 'ACTIVE'
      GROUP BY pairs.category_id)
SELECT c.id AS category_id, coalesce(t.total, 0) AS total, CAST(ceil(coalesce(t.total, 0) / 10) AS BIGINT) AS last_page
FROM (SELECT DISTINCT id FROM categories) c LEFT JOIN t ON t.category_id = c.id
