, steps AS (
    SELECT DISTINCT event_name, entity_id, event_at_utc
    FROM stg_events
    WHERE event_name IN ('blocker_added', 'blocker_resolved') AND entity_id <> ''
),
blockers AS (
    SELECT event_at_utc,
        (SELECT min(r.event_at_utc) FROM steps r
         WHERE r.event_name = 'blocker_resolved' AND r.entity_id = b.entity_id AND r.event_at_utc >= b.event_at_utc) AS resolved_at
    FROM steps b
    WHERE event_name = 'blocker_added'
)
SELECT date_trunc('week', event_at_utc)::TIMESTAMP AS week_start_utc, count(*) AS blockers_added, count(resolved_at) AS blockers_resolved,
    median(date_diff('day', event_at_utc::DATE, resolved_at::DATE))::DOUBLE AS median_days_to_resolve
FROM blockers
GROUP BY 1
