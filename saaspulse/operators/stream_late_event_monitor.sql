SELECT date_trunc('week', event_at_utc) AS week_start_utc,
       count(*) AS total_event_count,
       count(*) FILTER (WHERE date_diff('day', CAST(event_at_utc AS DATE), CAST(ingested_at_utc AS DATE)) > 0)
           AS late_event_count,
       count(*) FILTER (WHERE ingested_at_utc IS NULL) AS missing_ingestion_count,
       round(100.0 * count(*) FILTER (WHERE date_diff('day', CAST(event_at_utc AS DATE),
             CAST(ingested_at_utc AS DATE)) > 0) / count(*), 2)::DOUBLE AS late_event_rate_pct,
       max(date_diff('day', CAST(event_at_utc AS DATE), CAST(ingested_at_utc AS DATE)))::BIGINT
           AS max_ingestion_lag_days
FROM stg_events
GROUP BY 1
