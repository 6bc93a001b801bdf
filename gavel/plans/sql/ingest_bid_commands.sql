WITH c AS (SELECT DISTINCT ON (seq) * FROM bid_commands ORDER BY seq),
l AS (
  SELECT seq, ts, received_at, product_id, kind, user_id, amount, is_auto_bid, max_amount, target_user_id,
         reason AS reason_text, client_ip,
         CASE WHEN kind IS NULL OR kind NOT IN ('BID', 'BUY_NOW', 'BAN') THEN 'UNKNOWN_KIND'
              WHEN kind = 'BID' AND amount IS NULL THEN 'MISSING_AMOUNT'
              WHEN kind = 'BID' AND is_auto_bid AND max_amount IS NULL THEN 'MISSING_CEILING'
              WHEN kind = 'BID' AND amount <= 0 THEN 'NON_POSITIVE_AMOUNT'
              WHEN kind = 'BAN' AND target_user_id IS NULL THEN 'MISSING_TARGET'
              WHEN kind = 'BAN' AND (reason IS NULL OR regexp_full_match(reason, '\s*')) THEN 'BLANK_REASON' END AS r
  FROM c)
SELECT seq, ts, received_at, product_id, kind, user_id, amount, is_auto_bid, max_amount, target_user_id,
       reason_text, client_ip, r IS NULL AS valid, r AS reason
FROM l
