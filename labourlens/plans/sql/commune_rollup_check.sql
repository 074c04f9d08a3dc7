, departements AS (
  SELECT code_departement, annee, sum(population_active) AS population_departement
  FROM active_population
  WHERE length(code_departement) = 2 OR (length(code_departement) = 3 AND starts_with(code_departement, '97'))
  GROUP BY code_departement, annee
), communes AS (
  SELECT CASE WHEN starts_with(code_departement, '97') THEN left(code_departement, 3) ELSE left(code_departement, 2) END
      AS code_departement,
    annee, sum(population_active) AS population_communes, count(DISTINCT code_departement) AS n_communes
  FROM active_population WHERE length(code_departement) = 5
  GROUP BY 1, 2
)
SELECT coalesce(d.code_departement, c.code_departement) AS code_departement, coalesce(d.annee, c.annee) AS annee,
  d.population_departement, c.population_communes, CAST(coalesce(c.n_communes, 0) AS BIGINT) AS n_communes,
  d.population_departement - c.population_communes AS gap
FROM departements d FULL OUTER JOIN communes c ON d.code_departement = c.code_departement AND d.annee = c.annee
