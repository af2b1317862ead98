SELECT
    date_trunc('week', event_at_utc) AS week_start_utc,
    count(*) AS total_events,
    count(*) FILTER (WHERE ingested_at_utc >= date_trunc('week', event_at_utc) + INTERVAL 7 DAY) AS after_close_events,
    count(*) FILTER (WHERE ingested_at_utc IS NULL) AS missing_ingestion,
    round(100.0 * count(*) FILTER (WHERE ingested_at_utc >= date_trunc('week', event_at_utc) + INTERVAL 7 DAY)
          / count(*), 2)::DOUBLE AS after_close_pct,
    max(date_diff('day', CAST(event_at_utc AS DATE), CAST(ingested_at_utc AS DATE)))::BIGINT AS max_ingestion_lag_days
FROM stg_events
GROUP BY 1
