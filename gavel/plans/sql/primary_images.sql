SELECT product_id, min(id) AS image_id, arg_min(url, id) AS url, count(*) AS primary_count
FROM product_images WHERE product_id IS NOT NULL AND is_primary
GROUP BY product_id
