WITH roots AS (SELECT id, parent_id, name, 0 AS level FROM categories WHERE parent_id IS NULL),
kids AS (SELECT c.id, c.parent_id, c.name, 1 AS level FROM categories c
         WHERE c.parent_id IN (SELECT id FROM roots)),
cnt AS (SELECT category_id, count(*) AS n FROM products GROUP BY category_id)
SELECT m.id AS category_id, m.parent_id, m.name, CAST(m.level AS INTEGER) AS level, coalesce(cnt.n, 0) AS product_count
FROM (SELECT * FROM roots UNION ALL SELECT * FROM kids) m LEFT JOIN cnt ON cnt.category_id = m.id
