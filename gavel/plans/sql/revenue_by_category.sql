SELECT c.name, CAST(sum(p.current_price) AS DECIMAL(25,2)) AS value
FROM products p JOIN categories c ON c.id = p.category_id
WHERE p.status = 'SOLD'
GROUP BY c.name
