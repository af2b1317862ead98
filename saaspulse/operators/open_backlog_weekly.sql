, enriched AS (
    SELECT t.*, a.plan_tier, a.region
    FROM stg_tasks t
    LEFT JOIN stg_projects p ON p.project_id = t.project_id
    LEFT JOIN stg_accounts a ON a.account_id = t.account_id
    LEFT JOIN stg_users u ON u.user_id = t.assignee_user_id
    WHERE NOT (coalesce(t.task_status, '') IN ('done', 'cancelled') AND t.completed_at_utc IS NULL)
),
weeks AS (
    SELECT unnest(generate_series(
        (SELECT date_trunc('week', least(min(created_at_utc), min(completed_at_utc)))::TIMESTAMP FROM enriched),
        (SELECT date_trunc('week', greatest(max(created_at_utc), max(completed_at_utc)))::TIMESTAMP FROM enriched),
        INTERVAL 7 DAY)) AS week_start_utc
)
SELECT week_start_utc, plan_tier, region, count(*) AS open_tasks,
    count(*) FILTER (WHERE due_at_utc < week_start_utc + INTERVAL 7 DAY) AS overdue_open_tasks,
    median(date_diff('day', created_at_utc::DATE, (week_start_utc + INTERVAL 7 DAY)::DATE))::DOUBLE AS median_age_days
FROM weeks
JOIN enriched ON created_at_utc < week_start_utc + INTERVAL 7 DAY
    AND (completed_at_utc IS NULL OR completed_at_utc >= week_start_utc + INTERVAL 7 DAY)
GROUP BY ALL
