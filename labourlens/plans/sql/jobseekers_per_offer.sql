, jobseekers AS (
  SELECT date, type_de_donnees, champ, age_detaille,
    CAST(sum(CASE WHEN categorie = 'A' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_a,
    CAST(sum(CASE WHEN categorie = 'ABC' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_abc
  FROM (SELECT DISTINCT * FROM stg_jobseekers WHERE date IS NOT NULL)
  GROUP BY date, type_de_donnees, champ, age_detaille
), offers AS (
  SELECT date, CAST(sum(nb_offres_collectees) AS BIGINT) AS nb_offres FROM offer_density GROUP BY date
)
SELECT j.*, nb_offres,
  CAST(round(CAST(cat_a / nullif(nb_offres, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS demandeurs_a_par_offre,
  CAST(round(CAST(cat_abc / nullif(nb_offres, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS demandeurs_abc_par_offre
FROM jobseekers j LEFT JOIN offers USING (date)
