, mix AS (
  SELECT code_departement, CAST(year(date) AS INTEGER) AS annee, type_d_emploi,
    CAST(coalesce(sum(nb_offres_collectees), 0) AS BIGINT) AS nb_offres
  FROM offer_density WHERE date IS NOT NULL AND code_departement IS NOT NULL
  GROUP BY code_departement, year(date), type_d_emploi
)
SELECT code_departement, annee, type_d_emploi, nb_offres,
  CAST(round(CAST(nb_offres / NULLIF(sum(nb_offres) OVER (PARTITION BY code_departement, annee), 0) AS DECIMAL(38,10)), 4) AS DOUBLE)
    AS share
FROM mix
