WITH pairs AS (SELECT DISTINCT user_id, product_id FROM bid_commands WHERE kind = 'BID'),
l AS (
  SELECT pairs.user_id, pairs.product_id,
         CASE WHEN p.id IS NULL THEN 'PRODUCT_NOT_FOUND'
              WHEN p.status IS DISTINCT FROM 'ACTIVE' THEN 'PRODUCT_ENDED'
              WHEN u.id IS NULL THEN 'USER_NOT_FOUND'
              WHEN coalesce(u.rating_score, 0) < 80 THEN 'LOW_SCORE' END AS reason
  FROM pairs LEFT JOIN products p ON p.id = pairs.product_id LEFT JOIN users u ON u.id = pairs.user_id)
SELECT user_id, product_id, reason IS NULL AS eligible, reason FROM l
