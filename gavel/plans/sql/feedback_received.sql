SELECT f.id AS feedback_id, f.to_user_id, f.from_user_id, u.full_name AS from_name, f.product_id,
       p.name AS product_name, f.score, f.comment, f.created_at
FROM feedbacks f LEFT JOIN users u ON u.id = f.from_user_id LEFT JOIN products p ON p.id = f.product_id
WHERE f.to_user_id IS NOT NULL
