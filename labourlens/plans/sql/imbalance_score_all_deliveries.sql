, all_population AS (
  SELECT geo AS code_departement, TRY_CAST(time_period AS INTEGER) AS annee, sum(obs_value_niveau) AS population_active
  FROM stg_population_all WHERE age IN ('Y15T24', 'Y25T54', 'Y55T64') AND sex = '_T'
  GROUP BY geo, time_period
), all_claimant_rate AS (
  SELECT b.annee_mois, b.code_departement, b.nb_alloc, p.population_active,
    CAST(round(CAST(b.nb_alloc / NULLIF(p.population_active, 0) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS taux_chomage_indemnise
  FROM stg_benefits_all b
  LEFT JOIN all_population p ON b.code_departement = p.code_departement AND year(b.annee_mois) = p.annee
), all_offer_density AS (
  SELECT date, code_departement, CAST(sum(nombre_d_offres_d_emploi) AS BIGINT) AS nb_offres_collectees
  FROM stg_offers_all
  WHERE type_d_offre_d_emploi = 'Offres d''emploi collectées' AND type_d_emploi IS NOT NULL AND type_d_emploi <> 'Total'
  GROUP BY date, code_departement, departement, code_region, region, type_d_emploi, qualification
), all_offers_per_month AS (
  SELECT code_departement, date, sum(nb_offres_collectees) AS nb_offres FROM all_offer_density
  WHERE code_departement IS NOT NULL AND date IS NOT NULL GROUP BY code_departement, date
), all_dim_territory AS (
  SELECT code_departement, departement, code_region, region FROM (
    SELECT *, row_number() OVER (PARTITION BY code_departement
      ORDER BY code_region ASC NULLS LAST, departement ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT code_departement, departement, code_region, region FROM stg_offers_all WHERE code_departement IS NOT NULL)
  ) WHERE rn = 1
), all_groups AS (
  SELECT c.annee_mois, c.code_departement, c.nb_alloc, c.taux_chomage_indemnise, c.population_active,
    CAST(sum(s.nb_offres) AS BIGINT) AS nb_offres
  FROM all_claimant_rate c
  LEFT JOIN all_offers_per_month s ON c.code_departement = s.code_departement AND c.annee_mois = s.date
  GROUP BY c.annee_mois, c.code_departement, c.nb_alloc, c.taux_chomage_indemnise, c.population_active
)
SELECT g.annee_mois, g.code_departement, d.departement, d.code_region, d.region, g.nb_alloc, g.nb_offres,
  g.taux_chomage_indemnise, g.population_active,
  CAST(round(CAST(g.nb_alloc / NULLIF(g.nb_offres, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS ratio_demandeurs_offres,
  CAST(round(CAST(g.nb_alloc / NULLIF(g.nb_offres, 0) * (1 + g.taux_chomage_indemnise / 100) AS DECIMAL(38,10)), 4) AS DOUBLE)
    AS score_desequilibre
FROM all_groups g JOIN all_dim_territory d ON g.code_departement = d.code_departement
