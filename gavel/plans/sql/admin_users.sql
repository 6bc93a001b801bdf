WITH n AS (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS pos FROM users)
SELECT id AS user_id, CAST(pos AS INTEGER) AS position, CAST(ceil(pos / 10) AS INTEGER) AS page, email, full_name,
       role, rating_score, rating_count, is_verified, created_at,
       (SELECT count(*) FROM users) AS total, CAST(ceil((SELECT count(*) FROM users) / 10) AS BIGINT) AS last_page
FROM n
