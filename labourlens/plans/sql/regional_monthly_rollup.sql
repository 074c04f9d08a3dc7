SELECT code_region, region, annee_mois,
  count(DISTINCT code_departement) AS n_departements,
  CAST(sum(nb_alloc) AS BIGINT) AS nb_alloc,
  CAST(sum(nb_offres) AS BIGINT) AS nb_offres,
  sum(population_active) AS population_active,
  CAST(round(CAST(100 * sum(CASE WHEN nb_alloc IS NOT NULL AND population_active IS NOT NULL THEN nb_alloc END)
    / NULLIF(sum(CASE WHEN nb_alloc IS NOT NULL AND population_active IS NOT NULL THEN population_active END), 0)
    AS DECIMAL(38,10)), 2) AS DOUBLE) AS taux_region
FROM imbalance_mart
GROUP BY code_region, region, annee_mois
