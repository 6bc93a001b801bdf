WITH c AS (SELECT product_id, count(*) AS n FROM bids GROUP BY product_id)
SELECT p.id AS product_id, p.name, p.start_price, p.current_price,
       CAST(round(CAST(epoch_us(p.end_time) - epoch_us(TIMESTAMPTZ '2026-11-01 00:00:00+00') AS DECIMAL(20,0)) / 3600000000, 1) AS DECIMAL(10,1)) AS hours_left,
       coalesce(c.n, 0) AS bid_count,
       CAST(row_number() OVER (ORDER BY p.end_time ASC, p.id ASC) AS INTEGER) AS position
FROM products p LEFT JOIN c ON c.product_id = p.id
WHERE p.status = 'ACTIVE' AND p.end_time < TIMESTAMPTZ '2026-11-01 00:00:00+00' + INTERVAL 12 HOUR
