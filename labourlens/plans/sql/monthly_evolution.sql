SELECT * FROM evolution_mart
