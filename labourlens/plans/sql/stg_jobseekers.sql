SELECT * FROM stg_jobseekers
