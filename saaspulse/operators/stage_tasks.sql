SELECT * FROM stg_tasks
