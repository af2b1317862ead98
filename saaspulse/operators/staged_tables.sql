-- Reference definitions of the staged and intermediate models, written as
-- plain row-level SQL for DuckDB over the five raw tables. Each query file in
-- this folder is appended to these common table expressions; the tests compare
-- the Spark operators against the result. Timestamps are turned into naive UTC
-- first, and as_of is the statement's start time.
WITH
params AS (
    SELECT timezone('UTC', now()) AS as_of, TIMESTAMP '2026-01-31 00:00:00' AS tenure_end
),
stg_accounts AS (
    SELECT
        regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_id,
        nullif(regexp_replace(account_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS account_name,
        nullif(regexp_replace(plan_tier, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS plan_tier,
        nullif(regexp_replace(region, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS region,
        seats_purchased,
        nullif(regexp_replace(account_status, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS account_status,
        timezone('UTC', created_at_utc) AS created_at_utc
    FROM accounts
),
stg_users AS (
    SELECT
        regexp_replace(user_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS user_id,
        regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_id,
        nullif(regexp_replace(user_first_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS user_first_name,
        nullif(regexp_replace(user_last_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS user_last_name,
        nullif(regexp_replace(role_type, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS role_type,
        nullif(regexp_replace(user_status, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS user_status,
        timezone('UTC', created_at_utc) AS created_at_utc,
        timezone('UTC', activated_at_utc) AS activated_at_utc,
        timezone('UTC', deactivated_at_utc) AS deactivated_at_utc
    FROM users
),
stg_projects AS (
    SELECT
        regexp_replace(project_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS project_id,
        regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_id,
        regexp_replace(owner_user_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS owner_user_id,
        nullif(regexp_replace(project_status, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS project_status,
        timezone('UTC', created_at_utc) AS created_at_utc,
        timezone('UTC', completed_at_utc) AS completed_at_utc
    FROM projects
),
stg_tasks AS (
    SELECT
        regexp_replace(task_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS task_id,
        regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_id,
        regexp_replace(project_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS project_id,
        regexp_replace(created_by_user_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS created_by_user_id,
        nullif(regexp_replace(assignee_user_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS assignee_user_id,
        nullif(regexp_replace(task_status, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS task_status,
        nullif(regexp_replace(priority, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS priority,
        has_blocker,
        timezone('UTC', created_at_utc) AS created_at_utc,
        timezone('UTC', start_at_utc) AS start_at_utc,
        timezone('UTC', due_at_utc) AS due_at_utc,
        timezone('UTC', completed_at_utc) AS completed_at_utc
    FROM tasks
),
stg_events AS (
    SELECT
        regexp_replace(event_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS event_id,
        regexp_replace(account_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS account_id,
        regexp_replace(user_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS user_id,
        nullif(regexp_replace(event_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS event_name,
        nullif(regexp_replace(entity_type, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS entity_type,
        regexp_replace(entity_id, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS entity_id,
        timezone('UTC', event_at_utc) AS event_at_utc,
        timezone('UTC', ingested_at_utc) AS ingested_at_utc
    FROM product_events
)
