, rolling_monthly AS (
  SELECT code_departement, date, CAST(sum(nb_offres_collectees) AS BIGINT) AS nb_offres_mois
  FROM offer_density WHERE code_departement IS NOT NULL AND date IS NOT NULL
  GROUP BY code_departement, date
)
SELECT code_departement, date, nb_offres_mois,
  CAST(sum(nb_offres_mois) OVER w AS BIGINT) AS nb_offres_12m,
  CAST(count(*) OVER w AS INTEGER) AS n_months
FROM rolling_monthly
WINDOW w AS (PARTITION BY code_departement ORDER BY year(date) * 12 + month(date)
  RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
