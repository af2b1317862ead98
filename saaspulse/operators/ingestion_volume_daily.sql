SELECT
    date_trunc('day', ingested_at_utc) AS ingest_day_utc,
    count(*) AS events_ingested,
    count(DISTINCT event_id) AS distinct_event_ids,
    count(*) FILTER (WHERE CAST(event_at_utc AS DATE) = CAST(ingested_at_utc AS DATE)) AS same_day_events,
    count(*) FILTER (WHERE CAST(event_at_utc AS DATE) < CAST(ingested_at_utc AS DATE)) AS late_events,
    min(event_at_utc) AS oldest_event_at_utc
FROM stg_events
GROUP BY 1
