WITH v AS (SELECT DISTINCT product_id FROM bids WHERE status = 'VALID')
SELECT p.id AS product_id,
       CAST(CASE WHEN p.current_price = 0 THEN p.start_price
                 ELSE coalesce(p.current_price, 0) + p.step_price END AS DECIMAL(16,2)) AS suggested_price,
       CAST(CASE WHEN v.product_id IS NULL THEN p.start_price
                 ELSE coalesce(p.current_price, 0) + p.step_price END AS DECIMAL(16,2)) AS min_valid_bid
FROM products p LEFT JOIN v ON v.product_id = p.id
