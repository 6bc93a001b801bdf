WITH t AS (
  SELECT product_id, amount, bidder_id,
         row_number() OVER (PARTITION BY product_id ORDER BY amount DESC, id DESC) AS rn
  FROM bids WHERE status = 'VALID' AND product_id IS NOT NULL),
j AS (
  SELECT p.id AS product_id, p.status, p.current_price, t.amount AS ledger_price, p.winner_id,
         t.bidder_id AS ledger_winner, t.product_id IS NOT NULL AS has_valid
  FROM products p LEFT JOIN t ON t.product_id = p.id AND t.rn = 1),
c AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN has_valid AND (current_price IS NULL OR current_price <> ledger_price) THEN 'PRICE_MISMATCH' END,
      CASE WHEN has_valid AND (winner_id IS NULL OR winner_id IS DISTINCT FROM ledger_winner) THEN 'WINNER_MISMATCH' END,
      CASE WHEN NOT has_valid AND winner_id IS NOT NULL THEN 'WINNER_WITHOUT_BIDS' END], lambda x: x IS NOT NULL)) AS checks
  FROM j)
SELECT product_id, status, current_price, ledger_price, winner_id, ledger_winner, checks FROM c WHERE len(checks) > 0
