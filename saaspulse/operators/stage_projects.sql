SELECT * FROM stg_projects
