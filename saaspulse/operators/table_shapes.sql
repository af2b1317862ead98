SELECT 'accounts' AS table_name, count(*) AS row_count, 7 AS column_count FROM accounts
UNION ALL SELECT 'users', count(*), 9 FROM users
UNION ALL SELECT 'projects', count(*), 6 FROM projects
UNION ALL SELECT 'tasks', count(*), 12 FROM tasks
UNION ALL SELECT 'product_events', count(*), 8 FROM product_events
