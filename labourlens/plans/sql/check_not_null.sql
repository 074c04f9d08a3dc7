, qr_age_band AS (
  SELECT age AS code_tranche_age,
    CASE age WHEN 'Y_LT15' THEN 'Moins de 15 ans' WHEN 'Y15T24' THEN '15 à 24 ans' WHEN 'Y25T54' THEN '25 à 54 ans'
      WHEN 'Y55T64' THEN '55 à 64 ans' WHEN 'Y_GE65' THEN '65 ans et plus' ELSE age END AS libelle_tranche_age
  FROM (SELECT DISTINCT age FROM stg_population)
)
SELECT 'stg_benefits' AS table_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_null FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'departement' AS column_name, CAST(count(*) FILTER (WHERE departement IS NULL) AS BIGINT) AS n_null FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'nb_alloc' AS column_name, CAST(count(*) FILTER (WHERE nb_alloc IS NULL) AS BIGINT) AS n_null FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'nb_indemnises' AS column_name, CAST(count(*) FILTER (WHERE nb_indemnises IS NULL) AS BIGINT) AS n_null FROM stg_benefits
UNION ALL
SELECT 'stg_benefits' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS n_null FROM stg_benefits
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'age_detaille' AS column_name, CAST(count(*) FILTER (WHERE age_detaille IS NULL) AS BIGINT) AS n_null FROM stg_jobseekers
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'categorie' AS column_name, CAST(count(*) FILTER (WHERE categorie IS NULL) AS BIGINT) AS n_null FROM stg_jobseekers
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_null FROM stg_jobseekers
UNION ALL
SELECT 'stg_jobseekers' AS table_name, 'nombre_de_demandeurs_d_emploi' AS column_name, CAST(count(*) FILTER (WHERE nombre_de_demandeurs_d_emploi IS NULL) AS BIGINT) AS n_null FROM stg_jobseekers
UNION ALL
SELECT 'stg_offers' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_null FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'departement' AS column_name, CAST(count(*) FILTER (WHERE departement IS NULL) AS BIGINT) AS n_null FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'nombre_d_offres_d_emploi' AS column_name, CAST(count(*) FILTER (WHERE nombre_d_offres_d_emploi IS NULL) AS BIGINT) AS n_null FROM stg_offers
UNION ALL
SELECT 'stg_offers' AS table_name, 'type_d_offre_d_emploi' AS column_name, CAST(count(*) FILTER (WHERE type_d_offre_d_emploi IS NULL) AS BIGINT) AS n_null FROM stg_offers
UNION ALL
SELECT 'stg_population' AS table_name, 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS n_null FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'geo' AS column_name, CAST(count(*) FILTER (WHERE geo IS NULL) AS BIGINT) AS n_null FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'rp_measure' AS column_name, CAST(count(*) FILTER (WHERE rp_measure IS NULL) AS BIGINT) AS n_null FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'sex' AS column_name, CAST(count(*) FILTER (WHERE sex IS NULL) AS BIGINT) AS n_null FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'time_period' AS column_name, CAST(count(*) FILTER (WHERE time_period IS NULL) AS BIGINT) AS n_null FROM stg_population
UNION ALL
SELECT 'stg_population' AS table_name, 'obs_value_niveau' AS column_name, CAST(count(*) FILTER (WHERE obs_value_niveau IS NULL) AS BIGINT) AS n_null FROM stg_population
UNION ALL
SELECT 'claimant_rate' AS table_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_null FROM claimant_rate
UNION ALL
SELECT 'claimant_rate' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM claimant_rate
UNION ALL
SELECT 'offer_density' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_null FROM offer_density
UNION ALL
SELECT 'offer_density' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM offer_density
UNION ALL
SELECT 'offer_density' AS table_name, 'nb_offres_collectees' AS column_name, CAST(count(*) FILTER (WHERE nb_offres_collectees IS NULL) AS BIGINT) AS n_null FROM offer_density
UNION ALL
SELECT 'dim_territory' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM dim_territory
UNION ALL
SELECT 'dim_territory' AS table_name, 'departement' AS column_name, CAST(count(*) FILTER (WHERE departement IS NULL) AS BIGINT) AS n_null FROM dim_territory
UNION ALL
SELECT 'dim_territory' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS n_null FROM dim_territory
UNION ALL
SELECT 'dim_age_band' AS table_name, 'code_tranche_age' AS column_name, CAST(count(*) FILTER (WHERE code_tranche_age IS NULL) AS BIGINT) AS n_null FROM qr_age_band
UNION ALL
SELECT 'dim_age_band' AS table_name, 'libelle_tranche_age' AS column_name, CAST(count(*) FILTER (WHERE libelle_tranche_age IS NULL) AS BIGINT) AS n_null FROM qr_age_band
UNION ALL
SELECT 'territory_snapshot' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM snapshot_mart
UNION ALL
SELECT 'imbalance_score' AS table_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_null FROM imbalance_mart
UNION ALL
SELECT 'imbalance_score' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM imbalance_mart
UNION ALL
SELECT 'monthly_evolution' AS table_name, 'annee_mois' AS column_name, CAST(count(*) FILTER (WHERE annee_mois IS NULL) AS BIGINT) AS n_null FROM evolution_mart
UNION ALL
SELECT 'monthly_evolution' AS table_name, 'code_departement' AS column_name, CAST(count(*) FILTER (WHERE code_departement IS NULL) AS BIGINT) AS n_null FROM evolution_mart
