SELECT b.id AS bid_id, b.product_id, p.seller_id,
       CAST(row_number() OVER (PARTITION BY b.product_id ORDER BY b.amount DESC, b.id DESC) AS INTEGER) AS position,
       b.bidder_id,
       CASE WHEN u.full_name IS NULL OR u.full_name = '' THEN 'Unknown' ELSE u.full_name END AS bidder_name,
       coalesce(u.rating_score, 0.0) AS rating_score, b.amount, b.max_amount, b.is_auto_bid, b.status, b.time
FROM bids b JOIN products p ON p.id = b.product_id LEFT JOIN users u ON u.id = b.bidder_id
