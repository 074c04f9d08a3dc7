, qr_age_band AS (
  SELECT age AS code_tranche_age,
    CASE age WHEN 'Y_LT15' THEN 'Moins de 15 ans' WHEN 'Y15T24' THEN '15 à 24 ans' WHEN 'Y25T54' THEN '25 à 54 ans'
      WHEN 'Y55T64' THEN '55 à 64 ans' WHEN 'Y_GE65' THEN '65 ans et plus' ELSE age END AS libelle_tranche_age
  FROM (SELECT DISTINCT age FROM stg_population)
)
, qr_counts AS (
SELECT 'stg_benefits' AS table_name, 'check_not_null' AS check_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_violations FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'check_not_null' AS check_name, 'departement' AS column_name, CAST(count(*) FILTER (WHERE departement IS NULL) AS BIGINT) AS n_violations FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'check_not_null' AS check_name, 'nb_alloc' AS column_name, CAST(count(*) FILTER (WHERE nb_alloc IS NULL) AS BIGINT) AS n_violations FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'check_not_null' AS check_name, 'nb_indemnises' AS column_name, CAST(count(*) FILTER (WHERE nb_indemnises IS NULL) AS BIGINT) AS n_violations FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'check_not_null' AS check_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS n_violations FROM stg_benefits
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'check_not_null' AS check_name, 'age_detaille' AS column_name, CAST(count(*) FILTER (WHERE age_detaille IS NULL) AS BIGINT) AS n_violations FROM stg_jobseekers
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'check_not_null' AS check_name, 'categorie' AS column_name, CAST(count(*) FILTER (WHERE categorie IS NULL) AS BIGINT) AS n_violations FROM stg_jobseekers
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'check_not_null' AS check_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_violations FROM stg_jobseekers
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'check_not_null' AS check_name, 'nombre_de_demandeurs_d_emploi' AS column_name, CAST(count(*) FILTER (WHERE nombre_de_demandeurs_d_emploi IS NULL) AS BIGINT) AS n_violations FROM stg_jobseekers
UNION ALL
SELECT 'stg_offers' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'check_not_null' AS check_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_violations FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'check_not_null' AS check_name, 'departement' AS column_name, CAST(count(*) FILTER (WHERE departement IS NULL) AS BIGINT) AS n_violations FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'check_not_null' AS check_name, 'nombre_d_offres_d_emploi' AS column_name, CAST(count(*) FILTER (WHERE nombre_d_offres_d_emploi IS NULL) AS BIGINT) AS n_violations FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'check_not_null' AS check_name, 'type_d_offre_d_emploi' AS column_name, CAST(count(*) FILTER (WHERE type_d_offre_d_emploi IS NULL) AS BIGINT) AS n_violations FROM stg_offers
UNION ALL
SELECT 'stg_population' AS table_name, 'check_not_null' AS check_name, 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS n_violations FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'check_not_null' AS check_name, 'geo' AS column_name, CAST(count(*) FILTER (WHERE geo IS NULL) AS BIGINT) AS n_violations FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'check_not_null' AS check_name, 'rp_measure' AS column_name, CAST(count(*) FILTER (WHERE rp_measure IS NULL) AS BIGINT) AS n_violations FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'check_not_null' AS check_name, 'sex' AS column_name, CAST(count(*) FILTER (WHERE sex IS NULL) AS BIGINT) AS n_violations FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'check_not_null' AS check_name, 'time_period' AS column_name, CAST(count(*) FILTER (WHERE time_period IS NULL) AS BIGINT) AS n_violations FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'check_not_null' AS check_name, 'obs_value_niveau' AS column_name, CAST(count(*) FILTER (WHERE obs_value_niveau IS NULL) AS BIGINT) AS n_violations FROM stg_population
UNION ALL
SELECT 'claimant_rate' AS table_name, 'check_not_null' AS check_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_violations FROM claimant_rate
UNION ALL
SELECT 'claimant_rate' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM claimant_rate
UNION ALL
SELECT 'offer_density' AS table_name, 'check_not_null' AS check_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_violations FROM offer_density
UNION ALL
SELECT 'offer_density' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM offer_density
UNION ALL
SELECT 'offer_density' AS table_name, 'check_not_null' AS check_name, 'nb_offres_collectees' AS column_name, CAST(count(*) FILTER (WHERE nb_offres_collectees IS NULL) AS BIGINT) AS n_violations FROM offer_density
UNION ALL
SELECT 'dim_territory' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM dim_territory
UNION ALL
SELECT 'dim_territory' AS table_name, 'check_not_null' AS check_name, 'departement' AS column_name, CAST(count(*) FILTER (WHERE departement IS NULL) AS BIGINT) AS n_violations FROM dim_territory
UNION ALL
SELECT 'dim_territory' AS table_name, 'check_not_null' AS check_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS n_violations FROM dim_territory
UNION ALL
SELECT 'dim_age_band' AS table_name, 'check_not_null' AS check_name, 'code_tranche_age' AS column_name, CAST(count(*) FILTER (WHERE code_tranche_age IS NULL) AS BIGINT) AS n_violations FROM qr_age_band
UNION ALL
SELECT 'dim_age_band' AS table_name, 'check_not_null' AS check_name, 'libelle_tranche_age' AS column_name, CAST(count(*) FILTER (WHERE libelle_tranche_age IS NULL) AS BIGINT) AS n_violations FROM qr_age_band
UNION ALL
SELECT 'territory_snapshot' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM snapshot_mart
UNION ALL
SELECT 'imbalance_score' AS table_name, 'check_not_null' AS check_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_violations FROM imbalance_mart
UNION ALL
SELECT 'imbalance_score' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM imbalance_mart
UNION ALL
SELECT 'monthly_evolution' AS table_name, 'check_not_null' AS check_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_violations FROM evolution_mart
UNION ALL
SELECT 'monthly_evolution' AS table_name, 'check_not_null' AS check_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_violations FROM evolution_mart
UNION ALL
SELECT 'dim_territory', 'check_unique', 'code_departement', CAST(count(*) AS BIGINT) FROM (SELECT code_departement FROM dim_territory WHERE code_departement IS NOT NULL GROUP BY code_departement HAVING count(*) > 1)
UNION ALL
SELECT 'dim_age_band', 'check_unique', 'code_tranche_age', CAST(count(*) AS BIGINT) FROM (SELECT code_tranche_age FROM qr_age_band WHERE code_tranche_age IS NOT NULL GROUP BY code_tranche_age HAVING count(*) > 1)
UNION ALL
SELECT 'territory_snapshot', 'check_unique', 'code_departement', CAST(count(*) AS BIGINT) FROM (SELECT code_departement FROM snapshot_mart WHERE code_departement IS NOT NULL GROUP BY code_departement HAVING count(*) > 1)
UNION ALL
SELECT 'stg_jobseekers', 'check_accepted_values', 'categorie', CAST(count(DISTINCT categorie) AS BIGINT) FROM stg_jobseekers WHERE categorie NOT IN ('A', 'B', 'C', 'D', 'E', 'ABC', 'ABCDE')
UNION ALL
SELECT 'stg_offers', 'check_accepted_values', 'type_d_offre_d_emploi', CAST(count(DISTINCT type_d_offre_d_emploi) AS BIGINT) FROM stg_offers WHERE type_d_offre_d_emploi NOT IN ('Offres d''emploi collectées', 'Offres d''emploi satisfaites')
UNION ALL
SELECT 'stg_offers', 'check_accepted_values', 'type_d_emploi', CAST(count(DISTINCT type_d_emploi) AS BIGINT) FROM stg_offers WHERE type_d_emploi NOT IN ('Emplois durables (plus de 6 mois)', 'Emplois temporaires (1 à 6 mois)', 'Emplois occasionnels (moins d''1 mois)', 'Total')
UNION ALL
SELECT 'stg_population', 'check_accepted_values', 'age', CAST(count(DISTINCT age) AS BIGINT) FROM stg_population WHERE age NOT IN ('Y_LT15', 'Y15T24', 'Y25T54', 'Y55T64', 'Y_GE65', 'Y_LT20', 'Y20T64', 'Y25T39', 'Y40T54', 'Y65T79', 'Y_GE80', '_T')
UNION ALL
SELECT 'stg_population', 'check_accepted_values', 'sex', CAST(count(DISTINCT sex) AS BIGINT) FROM stg_population WHERE sex NOT IN ('M', 'F', 'T', '_T')
UNION ALL
SELECT 'claimant_rate', 'check_rate_range', 'taux_chomage_indemnise', CAST(count(*) AS BIGINT) FROM claimant_rate WHERE taux_chomage_indemnise < 0 OR taux_chomage_indemnise > 50
UNION ALL
SELECT 'imbalance_score', 'check_non_negative', 'score_desequilibre', CAST(count(*) AS BIGINT) FROM imbalance_mart WHERE score_desequilibre < 0
UNION ALL
SELECT 'territory_snapshot', 'check_coverage', CAST(NULL AS VARCHAR), CAST(CASE WHEN (SELECT count(DISTINCT code_departement) FROM snapshot_mart) < 96 THEN 1 ELSE 0 END AS BIGINT)
UNION ALL
SELECT 'monthly_evolution', 'check_month_gaps', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT) FROM (
  SELECT annee_mois, lag(annee_mois) OVER (PARTITION BY code_departement ORDER BY annee_mois ASC NULLS LAST,
    nb_alloc ASC NULLS LAST, nb_od ASC NULLS LAST, nb_reprises ASC NULLS LAST) AS prev
  FROM evolution_mart) WHERE 12 * (year(annee_mois) - year(prev)) + (month(annee_mois) - month(prev)) > 1
)
, failed AS (SELECT table_name FROM qr_counts GROUP BY table_name HAVING bool_or(n_violations <> 0))
SELECT 'stg_benefits' AS table_name, CASE WHEN false THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN false THEN NULL ELSE (SELECT count(*) FROM stg_benefits) END AS n_rows
UNION ALL
SELECT 'stg_offers' AS table_name, CASE WHEN false THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN false THEN NULL ELSE (SELECT count(*) FROM stg_offers) END AS n_rows
UNION ALL
SELECT 'stg_jobseekers' AS table_name, CASE WHEN false THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN false THEN NULL ELSE (SELECT count(*) FROM stg_jobseekers) END AS n_rows
UNION ALL
SELECT 'stg_population' AS table_name, CASE WHEN false THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN false THEN NULL ELSE (SELECT count(*) FROM stg_population) END AS n_rows
UNION ALL
SELECT 'claimant_rate' AS table_name, CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('stg_benefits', 'stg_population')) > 0 THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('stg_benefits', 'stg_population')) > 0 THEN NULL ELSE (SELECT count(*) FROM claimant_rate) END AS n_rows
UNION ALL
SELECT 'offer_density' AS table_name, CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('stg_offers', 'stg_population')) > 0 THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('stg_offers', 'stg_population')) > 0 THEN NULL ELSE (SELECT count(*) FROM offer_density) END AS n_rows
UNION ALL
SELECT 'dim_territory' AS table_name, CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('stg_offers')) > 0 THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('stg_offers')) > 0 THEN NULL ELSE (SELECT count(*) FROM dim_territory) END AS n_rows
UNION ALL
SELECT 'territory_snapshot' AS table_name, CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('claimant_rate', 'dim_territory', 'offer_density', 'stg_benefits', 'stg_offers', 'stg_population')) > 0 THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('claimant_rate', 'dim_territory', 'offer_density', 'stg_benefits', 'stg_offers', 'stg_population')) > 0 THEN NULL ELSE (SELECT count(*) FROM snapshot_mart) END AS n_rows
UNION ALL
SELECT 'imbalance_score' AS table_name, CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('claimant_rate', 'dim_territory', 'offer_density', 'stg_benefits', 'stg_offers', 'stg_population')) > 0 THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('claimant_rate', 'dim_territory', 'offer_density', 'stg_benefits', 'stg_offers', 'stg_population')) > 0 THEN NULL ELSE (SELECT count(*) FROM imbalance_mart) END AS n_rows
UNION ALL
SELECT 'monthly_evolution' AS table_name, CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('claimant_rate', 'dim_territory', 'offer_density', 'stg_benefits', 'stg_offers', 'stg_population')) > 0 THEN 'skipped' ELSE 'written' END AS status,
  CASE WHEN (SELECT count(*) FROM failed WHERE table_name IN ('claimant_rate', 'dim_territory', 'offer_density', 'stg_benefits', 'stg_offers', 'stg_population')) > 0 THEN NULL ELSE (SELECT count(*) FROM evolution_mart) END AS n_rows
