SELECT b.product_id, list_sort(list(DISTINCT u.email)) AS emails
FROM bids b JOIN users u ON u.id = b.bidder_id
WHERE b.product_id IS NOT NULL AND b.status = 'VALID'
GROUP BY b.product_id
