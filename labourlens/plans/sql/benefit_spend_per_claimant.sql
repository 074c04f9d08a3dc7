, spend AS (
  SELECT code_departement, CAST(year(annee_mois) AS INTEGER) AS annee,
    CAST(count(DISTINCT annee_mois) AS BIGINT) AS n_months,
    CAST(sum(CAST(depense AS DECIMAL(38,10))) AS DOUBLE) AS depense,
    CAST(sum(nb_indemnises) AS BIGINT) AS nb_indemnises
  FROM (SELECT DISTINCT * FROM stg_benefits WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL)
  GROUP BY code_departement, year(annee_mois)
)
SELECT code_departement, annee, n_months, depense, nb_indemnises,
  CAST(round(CAST(depense / NULLIF(nb_indemnises, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS spend_per_claimant_month
FROM spend
