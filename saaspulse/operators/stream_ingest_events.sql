SELECT *, date_trunc('week', event_at_utc) AS event_week_start_utc FROM stg_events
