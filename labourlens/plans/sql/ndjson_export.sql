SELECT * FROM stg_offers
