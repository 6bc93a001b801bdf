WITH c AS (SELECT product_id, count(*) AS n FROM bids GROUP BY product_id),
tb AS (SELECT product_id, bidder_id, row_number() OVER (PARTITION BY product_id ORDER BY amount DESC, id DESC) AS rn
       FROM bids WHERE product_id IS NOT NULL),
img AS (SELECT product_id, list(url ORDER BY id) AS urls FROM product_images WHERE is_primary AND product_id IS NOT NULL GROUP BY product_id)
SELECT p.seller_id, p.id AS product_id, p.name, p.current_price, p.end_time, coalesce(img.urls, []) AS primary_images,
       coalesce(c.n, 0) AS bid_count, CASE WHEN u.full_name = '' THEN NULL ELSE u.full_name END AS current_bidder_name
FROM products p LEFT JOIN c ON c.product_id = p.id LEFT JOIN tb ON tb.product_id = p.id AND tb.rn = 1
LEFT JOIN users u ON u.id = tb.bidder_id LEFT JOIN img ON img.product_id = p.id
WHERE p.seller_id IS NOT NULL AND p.status = 'ACTIVE'
