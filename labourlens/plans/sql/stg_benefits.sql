SELECT * FROM stg_benefits
