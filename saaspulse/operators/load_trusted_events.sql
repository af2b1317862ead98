, ranked AS (
    SELECT *,
        CASE WHEN coalesce(event_id, '') = '' THEN 1 ELSE count(*) OVER (PARTITION BY event_id) END AS delivery_count,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY ingested_at_utc NULLS LAST, event_at_utc NULLS LAST, account_id NULLS LAST, user_id NULLS LAST,
                event_name NULLS LAST, entity_type NULLS LAST, entity_id NULLS LAST
        ) AS place
    FROM stg_events
)
SELECT event_id, account_id, user_id, event_name, entity_type, entity_id, event_at_utc, ingested_at_utc, delivery_count,
    CASE
        WHEN coalesce(event_id, '') = '' THEN 'missing_id'
        WHEN NOT EXISTS (SELECT 1 FROM stg_accounts a WHERE a.account_id = e.account_id AND a.account_id <> '') THEN 'unknown_account'
        WHEN NOT EXISTS (SELECT 1 FROM stg_users u WHERE u.user_id = e.user_id AND u.user_id <> '') THEN 'unknown_user'
        WHEN event_name IS NULL OR event_name NOT IN (
            'task_created', 'task_completed', 'handoff_completed', 'blocker_resolved', 'login_succeeded', 'dashboard_viewed',
            'project_created', 'task_assigned', 'task_status_changed', 'blocker_added', 'work_note_added'
        ) THEN 'unknown_event'
        WHEN ingested_at_utc < event_at_utc THEN 'arrived_before_event'
    END AS reject_reason
FROM ranked e
WHERE place = 1 OR coalesce(event_id, '') = ''
