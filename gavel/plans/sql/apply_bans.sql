WITH bans AS (
  SELECT DISTINCT c.product_id, c.target_user_id AS bidder_id
  FROM bid_commands c JOIN products p ON p.id = c.product_id
  WHERE c.kind = 'BAN' AND c.target_user_id IS NOT NULL AND c.user_id = p.seller_id),
bp AS (SELECT DISTINCT product_id FROM bans),
b AS (
  SELECT b.*, (x.bidder_id IS NOT NULL) AS banned
  FROM bids b JOIN bp ON bp.product_id = b.product_id
  LEFT JOIN bans x ON x.product_id = b.product_id AND x.bidder_id = b.bidder_id),
top AS (
  SELECT product_id, amount, bidder_id,
         row_number() OVER (PARTITION BY product_id ORDER BY amount DESC, id DESC) AS rn
  FROM b WHERE NOT banned AND status = 'VALID'),
rej AS (SELECT product_id, count(*) FILTER (WHERE banned AND status IS DISTINCT FROM 'REJECTED') AS n FROM b GROUP BY product_id)
SELECT p.id AS product_id, coalesce(top.amount, p.start_price) AS price, top.bidder_id AS winner_id, p.status,
       coalesce(rej.n, 0) AS rejected_bids
FROM products p JOIN bp ON bp.product_id = p.id
LEFT JOIN top ON top.product_id = p.id AND top.rn = 1
LEFT JOIN rej ON rej.product_id = p.id
