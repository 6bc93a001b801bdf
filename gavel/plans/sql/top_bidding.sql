WITH c AS (SELECT product_id, count(*) AS n FROM bids GROUP BY product_id),
tb AS (SELECT product_id, bidder_id, row_number() OVER (PARTITION BY product_id ORDER BY amount DESC, id DESC) AS rn
       FROM bids WHERE status = 'VALID' AND product_id IS NOT NULL),
img AS (SELECT product_id, list(url ORDER BY id) AS urls FROM product_images WHERE is_primary AND product_id IS NOT NULL GROUP BY product_id),
top AS (SELECT p.id, p.name, coalesce(c.n, 0) AS bid_count, p.current_price,
               row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, p.id ASC) AS rk
        FROM products p LEFT JOIN c ON c.product_id = p.id WHERE p.status = 'ACTIVE')
SELECT CAST(top.rk AS INTEGER) AS rank, top.id AS product_id, top.name, top.bid_count, top.current_price,
       CASE WHEN u.full_name IS NULL OR u.full_name = '' THEN NULL
            ELSE '****' || regexp_extract(u.full_name, '(\S+)\s*$', 1) END AS top_bidder_masked,
       coalesce(img.urls, []) AS primary_images
FROM top LEFT JOIN tb ON tb.product_id = top.id AND tb.rn = 1 LEFT JOIN users u ON u.id = tb.bidder_id
LEFT JOIN img ON img.product_id = top.id
WHERE top.rk <= 5
