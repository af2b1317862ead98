, refs AS (
    SELECT 'users.account_id' AS relationship, 'accounts' AS parent_table, account_id AS v,
           account_id IN (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL) AS found
    FROM stg_users WHERE account_id IS NOT NULL
    UNION ALL SELECT 'projects.account_id', 'accounts', account_id,
           account_id IN (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL)
    FROM stg_projects WHERE account_id IS NOT NULL
    UNION ALL SELECT 'tasks.account_id', 'accounts', account_id,
           account_id IN (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL)
    FROM stg_tasks WHERE account_id IS NOT NULL
    UNION ALL SELECT 'product_events.account_id', 'accounts', account_id,
           account_id IN (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL)
    FROM stg_events WHERE account_id IS NOT NULL
    UNION ALL SELECT 'projects.owner_user_id', 'users', owner_user_id,
           owner_user_id IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
    FROM stg_projects WHERE owner_user_id IS NOT NULL
    UNION ALL SELECT 'tasks.created_by_user_id', 'users', created_by_user_id,
           created_by_user_id IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
    FROM stg_tasks WHERE created_by_user_id IS NOT NULL
    UNION ALL SELECT 'tasks.assignee_user_id', 'users', assignee_user_id,
           assignee_user_id IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
    FROM stg_tasks WHERE assignee_user_id IS NOT NULL
    UNION ALL SELECT 'product_events.user_id', 'users', user_id,
           user_id IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
    FROM stg_events WHERE user_id IS NOT NULL
    UNION ALL SELECT 'tasks.project_id', 'projects', project_id,
           project_id IN (SELECT project_id FROM stg_projects WHERE project_id IS NOT NULL)
    FROM stg_tasks WHERE project_id IS NOT NULL
    UNION ALL SELECT 'product_events.entity_id', 'entity', entity_id,
           coalesce(CASE entity_type
               WHEN 'task' THEN entity_id IN (SELECT task_id FROM stg_tasks WHERE task_id IS NOT NULL)
               WHEN 'project' THEN entity_id IN (SELECT project_id FROM stg_projects WHERE project_id IS NOT NULL)
               WHEN 'account' THEN entity_id IN (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL)
           END, false)
    FROM stg_events WHERE entity_id IS NOT NULL
)
SELECT relationship, parent_table, count(*) AS checked_rows, count(*) FILTER (WHERE NOT found) AS orphan_rows
FROM refs GROUP BY 1, 2
