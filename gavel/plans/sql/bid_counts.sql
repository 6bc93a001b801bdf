SELECT p.id AS product_id,
       count(b.id) AS bid_count,
       count(b.id) FILTER (WHERE b.status = 'VALID') AS valid_count
FROM products p LEFT JOIN bids b ON b.product_id = p.id
GROUP BY p.id
