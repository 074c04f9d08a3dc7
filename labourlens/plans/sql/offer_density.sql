SELECT * FROM offer_density
