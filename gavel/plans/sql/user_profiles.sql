SELECT id AS user_id, email, full_name, address, role, coalesce(rating_score, 0.0) AS rating_score,
       coalesce(rating_count, 0) AS rating_count, is_verified, created_at
FROM users
