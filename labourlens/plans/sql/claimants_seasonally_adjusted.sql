, monthly AS (
  SELECT code_departement, annee_mois, max(nb_alloc) AS nb_alloc, year(annee_mois) * 12 + month(annee_mois) AS m
  FROM stg_benefits WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL
  GROUP BY code_departement, annee_mois
), trend AS (
  SELECT a.code_departement, a.m,
    CASE WHEN count(b.nb_alloc) = 13
      THEN sum(b.nb_alloc * CASE WHEN abs(b.m - a.m) = 6 THEN 0.5 ELSE 1.0 END) / 12.0 END AS tendance
  FROM monthly a JOIN monthly b ON a.code_departement = b.code_departement AND abs(b.m - a.m) <= 6
  GROUP BY a.code_departement, a.m
), season AS (
  SELECT code_departement, m % 12 AS of_year, median(nb_alloc / CAST(tendance AS DOUBLE)) AS s
  FROM monthly JOIN trend USING (code_departement, m) WHERE tendance > 0
  GROUP BY code_departement, m % 12
), level AS (
  SELECT code_departement, avg(s) AS mean FROM season GROUP BY code_departement HAVING count(s) = 12
), adjusted AS (
  SELECT monthly.*, CAST(tendance AS DOUBLE) AS tendance, s / nullif(mean, 0) AS coefficient,
    nb_alloc / nullif(s / nullif(mean, 0), 0) AS cvs
  FROM monthly JOIN trend USING (code_departement, m)
  LEFT JOIN level USING (code_departement)
  LEFT JOIN season ON season.code_departement = monthly.code_departement AND of_year = monthly.m % 12
)
SELECT a.code_departement, a.annee_mois, a.nb_alloc, a.tendance, a.coefficient AS coefficient_saisonnier,
  a.cvs AS nb_alloc_cvs, (a.cvs - b.cvs) / nullif(b.cvs, 0) * 100 AS evolution_cvs_pct
FROM adjusted a LEFT JOIN adjusted b ON a.code_departement = b.code_departement AND b.m = a.m - 1
