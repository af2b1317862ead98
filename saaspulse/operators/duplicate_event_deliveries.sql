, copies AS (
    SELECT date_trunc('week', event_at_utc) AS week_start_utc, event_id, account_id, user_id, event_name,
           entity_type, entity_id, event_at_utc, ingested_at_utc, count(*) AS n
    FROM stg_events
    GROUP BY ALL
), marked AS (
    SELECT *, min(ingested_at_utc) OVER (PARTITION BY week_start_utc, event_id) AS first_arrival,
              sum(n) OVER (PARTITION BY week_start_utc, event_id) AS id_rows
    FROM copies
)
SELECT week_start_utc,
       sum(n)::BIGINT AS event_rows,
       count(DISTINCT event_id) AS distinct_event_ids,
       count(DISTINCT event_id) FILTER (WHERE id_rows > 1) AS repeated_event_ids,
       sum(n - 1)::BIGINT AS identical_copies,
       coalesce(sum(n) FILTER (WHERE ingested_at_utc > first_arrival), 0)::BIGINT AS later_redeliveries
FROM marked
GROUP BY 1
