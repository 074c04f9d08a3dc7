SELECT * FROM active_population
