SELECT 'users_created_le_activated' AS rule, 'users' AS table_name,
       count(*) FILTER (WHERE created_at_utc IS NOT NULL AND activated_at_utc IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE created_at_utc > activated_at_utc) AS violations FROM stg_users
UNION ALL SELECT 'users_activated_le_deactivated', 'users',
       count(*) FILTER (WHERE activated_at_utc IS NOT NULL AND deactivated_at_utc IS NOT NULL),
       count(*) FILTER (WHERE activated_at_utc > deactivated_at_utc) FROM stg_users
UNION ALL SELECT 'projects_created_le_completed', 'projects',
       count(*) FILTER (WHERE created_at_utc IS NOT NULL AND completed_at_utc IS NOT NULL),
       count(*) FILTER (WHERE created_at_utc > completed_at_utc) FROM stg_projects
UNION ALL SELECT 'tasks_created_le_start', 'tasks',
       count(*) FILTER (WHERE created_at_utc IS NOT NULL AND start_at_utc IS NOT NULL),
       count(*) FILTER (WHERE created_at_utc > start_at_utc) FROM stg_tasks
UNION ALL SELECT 'tasks_start_le_due', 'tasks',
       count(*) FILTER (WHERE start_at_utc IS NOT NULL AND due_at_utc IS NOT NULL),
       count(*) FILTER (WHERE start_at_utc > due_at_utc) FROM stg_tasks
UNION ALL SELECT 'tasks_created_le_completed', 'tasks',
       count(*) FILTER (WHERE created_at_utc IS NOT NULL AND completed_at_utc IS NOT NULL),
       count(*) FILTER (WHERE created_at_utc > completed_at_utc) FROM stg_tasks
UNION ALL SELECT 'events_event_le_ingested', 'product_events',
       count(*) FILTER (WHERE event_at_utc IS NOT NULL AND ingested_at_utc IS NOT NULL),
       count(*) FILTER (WHERE event_at_utc > ingested_at_utc) FROM stg_events
