SELECT e.event_id, e.event_name, e.entity_type, e.entity_id, e.event_at_utc,
       EXISTS (SELECT 1 FROM stg_tasks t WHERE t.task_id = e.entity_id) AS task_found
FROM stg_events e
WHERE e.event_name IN ('task_completed', 'handoff_completed')
  AND NOT EXISTS (SELECT 1 FROM stg_tasks t WHERE t.task_id = e.entity_id AND t.task_status = 'done')
