WITH n AS (
  SELECT to_user_id, sum(score) AS s, count(*) AS c FROM feedbacks
  WHERE created_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND to_user_id IS NOT NULL GROUP BY to_user_id)
SELECT u.id AS user_id, coalesce(u.rating_score, 0) + coalesce(n.s, 0) AS rating_score,
       CAST(coalesce(u.rating_count, 0) + coalesce(n.c, 0) AS BIGINT) AS rating_count,
       CAST(coalesce(n.c, 0) AS BIGINT) AS new_feedback
FROM users u LEFT JOIN n ON n.to_user_id = u.id
