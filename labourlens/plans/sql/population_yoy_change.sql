SELECT a.code_departement, a.annee, a.population_active, p.population_active AS population_previous,
  CAST(round(CAST((a.population_active - p.population_active) / NULLIF(p.population_active, 0) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE)
    AS change_pct
FROM active_population a
LEFT JOIN active_population p ON p.code_departement = a.code_departement AND p.annee = a.annee - 1
