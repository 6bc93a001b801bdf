SELECT c.id AS category_id,
       NOT (EXISTS (SELECT 1 FROM products p WHERE p.category_id = c.id)
            OR EXISTS (SELECT 1 FROM categories k WHERE k.parent_id = c.id)) AS deletable,
       CASE WHEN EXISTS (SELECT 1 FROM products p WHERE p.category_id = c.id) THEN 'HAS_PRODUCTS'
            WHEN EXISTS (SELECT 1 FROM categories k WHERE k.parent_id = c.id) THEN 'HAS_CHILDREN' END AS reason
FROM categories c
