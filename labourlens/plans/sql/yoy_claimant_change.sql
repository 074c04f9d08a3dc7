, yoy_monthly AS (
  SELECT code_departement, annee_mois, CAST(sum(nb_alloc) AS BIGINT) AS nb_alloc
  FROM (SELECT DISTINCT * FROM stg_benefits WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL)
  GROUP BY code_departement, annee_mois
)
SELECT m.code_departement, m.annee_mois, m.nb_alloc, p.nb_alloc AS nb_alloc_year_before,
  CAST(round(CAST((m.nb_alloc - p.nb_alloc) / NULLIF(p.nb_alloc, 0) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS yoy_pct
FROM yoy_monthly m
LEFT JOIN yoy_monthly p ON p.code_departement = m.code_departement
  AND p.annee_mois = CAST(m.annee_mois - INTERVAL 12 MONTH AS DATE)
