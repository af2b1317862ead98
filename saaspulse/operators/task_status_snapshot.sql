SELECT account_id, task_status, priority,
       count(*) AS task_rows,
       count(DISTINCT task_id) AS distinct_tasks,
       count(*) FILTER (WHERE has_blocker) AS with_blocker,
       count(*) FILTER (WHERE assignee_user_id IS NULL) AS unassigned
FROM stg_tasks
GROUP BY 1, 2, 3
