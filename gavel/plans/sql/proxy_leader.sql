WITH r AS (
  SELECT product_id, id, bidder_id, coalesce(max_amount, amount) AS ceiling, time,
         row_number() OVER (PARTITION BY product_id
                            ORDER BY coalesce(max_amount, amount) DESC, time ASC NULLS LAST, id ASC) AS rn
  FROM bids WHERE product_id IS NOT NULL AND status = 'VALID')
SELECT product_id, id AS bid_id, bidder_id, ceiling, time FROM r WHERE rn = 1
