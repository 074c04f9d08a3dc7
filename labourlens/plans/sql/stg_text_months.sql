SELECT * FROM stg_text_months
