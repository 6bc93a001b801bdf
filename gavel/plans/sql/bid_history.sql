SELECT b.id AS bid_id, b.product_id,
       CAST(row_number() OVER (PARTITION BY b.product_id ORDER BY b.time DESC NULLS FIRST, b.id DESC) AS INTEGER) AS position,
       b.time, b.amount,
       '****' || regexp_extract(CASE WHEN u.full_name IS NULL OR u.full_name = '' THEN 'Unknown' ELSE u.full_name END,
                                '(\S+)\s*$', 1) AS bidder_name
FROM bids b LEFT JOIN users u ON u.id = b.bidder_id
WHERE b.product_id IS NOT NULL
