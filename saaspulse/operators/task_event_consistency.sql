-- Each task event with whether its task exists and whether any row of it agrees.
, judged AS (
    SELECT date_trunc('week', e.event_at_utc) AS week_start_utc, e.event_name,
           EXISTS (SELECT 1 FROM stg_tasks t WHERE t.task_id = e.entity_id) AS is_known,
           EXISTS (
               SELECT 1 FROM stg_tasks t
               WHERE t.task_id = e.entity_id
                 AND CASE WHEN e.event_name IN ('task_completed', 'handoff_completed') THEN t.task_status = 'done'
                          ELSE t.task_status = 'blocked' OR t.has_blocker END
           ) AS agrees
    FROM stg_events e
    WHERE e.event_name IN ('task_completed', 'handoff_completed', 'blocker_added', 'blocker_resolved')
)
SELECT week_start_utc, event_name, count(*) AS event_count,
       count(*) FILTER (NOT is_known) AS unknown_task_events,
       count(*) FILTER (is_known AND NOT agrees) AS disagreeing_events,
       round(10000.0::DOUBLE * count(*) FILTER (is_known AND NOT agrees) / nullif(count(*) FILTER (is_known), 0)) / 100 AS disagreeing_pct
FROM judged
GROUP BY ALL
