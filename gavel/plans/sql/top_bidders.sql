WITH per AS (SELECT bidder_id, count(*) AS n, sum(amount) AS amt FROM bids GROUP BY bidder_id),
j AS (SELECT u.id AS user_id, u.full_name, u.rating_score, coalesce(per.n, 0) AS total_bids,
             CAST(per.amt AS DECIMAL(25,2)) AS total_bid_amount
      FROM users u LEFT JOIN per ON per.bidder_id = u.id WHERE u.role = 'BIDDER')
SELECT *, CAST(row_number() OVER (ORDER BY total_bids DESC, user_id ASC) AS INTEGER) AS position FROM j
