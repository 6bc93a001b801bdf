SELECT 'categories' AS label, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM categories
UNION ALL SELECT 'users', count(*), count(DISTINCT id) FROM users
UNION ALL SELECT 'products', count(*), count(DISTINCT id) FROM products
UNION ALL SELECT 'bids', count(*), count(DISTINCT id) FROM bids
UNION ALL SELECT 'bid_commands', count(*), count(DISTINCT seq) FROM bid_commands
UNION ALL SELECT 'product_images', count(*), count(DISTINCT id) FROM product_images
UNION ALL SELECT 'product_questions', count(*), count(DISTINCT id) FROM product_questions
UNION ALL SELECT 'feedbacks', count(*), count(DISTINCT id) FROM feedbacks
UNION ALL SELECT 'auction_orders', count(*), count(DISTINCT id) FROM auction_orders
UNION ALL SELECT 'order_events', count(*), count(DISTINCT event_id) FROM order_events
UNION ALL SELECT 'mail_queue', count(*), count(DISTINCT msg_id) FROM mail_queue
