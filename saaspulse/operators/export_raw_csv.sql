SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'projects', count(*) FROM projects
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'product_events', count(*) FROM product_events
