, keyed AS (
    SELECT 'accounts' AS table_name, 'account_id' AS key_column, account_id AS k FROM stg_accounts
    UNION ALL SELECT 'users', 'user_id', user_id FROM stg_users
    UNION ALL SELECT 'projects', 'project_id', project_id FROM stg_projects
    UNION ALL SELECT 'tasks', 'task_id', task_id FROM stg_tasks
    UNION ALL SELECT 'product_events', 'event_id', event_id FROM stg_events
), per_key AS (
    SELECT table_name, key_column, nullif(k, '') AS k, count(*) AS n FROM keyed GROUP BY 1, 2, 3
)
SELECT table_name, key_column,
       sum(n)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0)::BIGINT AS duplicate_rows
FROM per_key
GROUP BY 1, 2
