WITH img AS (SELECT product_id, list(url ORDER BY id) AS urls FROM product_images WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT o.id AS order_id, o.product_id, p.name AS product_name, p.status AS product_status,
       coalesce(img.urls, []) AS image_urls, o.amount, o.payment_status, o.status,
       b.email AS buyer_email, s.email AS seller_email,
       list_sort(list_distinct(list_filter([o.buyer_id, o.seller_id], lambda x: x IS NOT NULL))) AS viewer_ids
FROM auction_orders o LEFT JOIN products p ON p.id = o.product_id LEFT JOIN img ON img.product_id = o.product_id
LEFT JOIN users b ON b.id = o.buyer_id LEFT JOIN users s ON s.id = o.seller_id
