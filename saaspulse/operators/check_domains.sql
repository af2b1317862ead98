, vals AS (
    SELECT 'accounts.plan_tier' AS column_name, plan_tier AS value FROM stg_accounts
        WHERE plan_tier NOT IN ('starter', 'growth', 'enterprise')
    UNION ALL SELECT 'accounts.region', region FROM stg_accounts WHERE region NOT IN ('NA', 'EMEA', 'LATAM', 'APAC')
    UNION ALL SELECT 'accounts.account_status', account_status FROM stg_accounts WHERE account_status NOT IN ('active')
    UNION ALL SELECT 'users.role_type', role_type FROM stg_users WHERE role_type NOT IN ('admin', 'manager', 'member')
    UNION ALL SELECT 'users.user_status', user_status FROM stg_users WHERE user_status NOT IN ('active', 'deactivated')
    UNION ALL SELECT 'projects.project_status', project_status FROM stg_projects
        WHERE project_status NOT IN ('active', 'completed', 'archived')
    UNION ALL SELECT 'tasks.task_status', task_status FROM stg_tasks
        WHERE task_status NOT IN ('backlog', 'in_progress', 'done', 'cancelled', 'blocked')
    UNION ALL SELECT 'tasks.priority', priority FROM stg_tasks WHERE priority NOT IN ('low', 'medium', 'high', 'critical')
    UNION ALL SELECT 'product_events.entity_type', entity_type FROM stg_events
        WHERE entity_type NOT IN ('account', 'project', 'task')
    UNION ALL SELECT 'product_events.event_name', event_name FROM stg_events
        WHERE event_name NOT IN ('task_created', 'task_completed', 'handoff_completed', 'blocker_resolved',
                                 'login_succeeded', 'dashboard_viewed', 'project_created', 'task_assigned',
                                 'task_status_changed', 'blocker_added', 'work_note_added')
)
SELECT column_name, value, count(*) AS row_count FROM vals GROUP BY 1, 2
