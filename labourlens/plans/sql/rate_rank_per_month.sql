SELECT annee_mois, code_departement, taux_chomage_indemnise, rank_in_month, n_in_month,
  CASE WHEN n_in_month = 1 THEN 1.0
    ELSE CAST(round(CAST((n_in_month - rank_in_month) / (n_in_month - 1) AS DECIMAL(38,10)), 4) AS DOUBLE) END AS percentile
FROM (
  SELECT annee_mois, code_departement, taux_chomage_indemnise,
    CAST(rank() OVER (PARTITION BY annee_mois ORDER BY taux_chomage_indemnise DESC) AS INTEGER) AS rank_in_month,
    CAST(count(*) OVER (PARTITION BY annee_mois) AS BIGINT) AS n_in_month
  FROM imbalance_mart WHERE taux_chomage_indemnise IS NOT NULL AND annee_mois IS NOT NULL
)
