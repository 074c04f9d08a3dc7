SELECT annee_mois, CAST(rank_in_month AS INTEGER) AS rank_in_month, code_departement, departement, nb_alloc, nb_offres,
  score_desequilibre
FROM (
  SELECT *, row_number() OVER (PARTITION BY annee_mois ORDER BY score_desequilibre DESC,
    code_departement ASC NULLS LAST, nb_alloc DESC NULLS LAST) AS rank_in_month
  FROM imbalance_mart WHERE score_desequilibre IS NOT NULL AND annee_mois IS NOT NULL
) WHERE rank_in_month <= 10
