SELECT id AS user_id,
       CASE WHEN full_name IS NULL OR full_name = '' THEN NULL
            ELSE '****' || regexp_extract(full_name, '(\S+)\s*$', 1) END AS masked
FROM users
