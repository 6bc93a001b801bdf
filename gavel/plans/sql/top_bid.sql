WITH a AS (
  SELECT product_id, id, amount, bidder_id,
         row_number() OVER (PARTITION BY product_id ORDER BY amount DESC, id DESC) AS rn
  FROM bids WHERE product_id IS NOT NULL),
v AS (
  SELECT product_id, id, amount, bidder_id,
         row_number() OVER (PARTITION BY product_id ORDER BY amount DESC, id DESC) AS rn
  FROM bids WHERE product_id IS NOT NULL AND status = 'VALID')
SELECT a.product_id, a.id AS any_bid_id, a.amount AS any_amount, a.bidder_id AS any_bidder_id,
       v.id AS valid_bid_id, v.amount AS valid_amount, v.bidder_id AS valid_bidder_id
FROM a LEFT JOIN v ON v.product_id = a.product_id AND v.rn = 1
WHERE a.rn = 1
