-- Shared staging for the DuckDB statements: typed latest deliveries of the
-- four feeds, following the staging rules of the Spark jobs.
WITH
b_all AS (
  SELECT record_id, delivery_id, delivered_at, raw_data,
    CASE WHEN json_valid(raw_data) THEN CASE WHEN json_type(raw_data) = 'OBJECT' THEN CAST(raw_data AS JSON) END END AS j
  FROM benefit_records
),
b_text AS (
  SELECT record_id, delivery_id, delivered_at, raw_data, j,
    NULLIF(json_extract_string(j, '$.aj_moy'), '') AS t_aj_moy,
    NULLIF(json_extract_string(j, '$.annee_mois'), '') AS t_annee_mois,
    NULLIF(json_extract_string(j, '$.code_departement'), '') AS t_code_departement,
    NULLIF(json_extract_string(j, '$.departement'), '') AS t_departement,
    NULLIF(json_extract_string(j, '$.depense'), '') AS t_depense,
    NULLIF(json_extract_string(j, '$.duree_moy'), '') AS t_duree_moy,
    NULLIF(json_extract_string(j, '$.fdd'), '') AS t_fdd,
    NULLIF(json_extract_string(j, '$.montant_indemnisation_net_tous'), '') AS t_montant_indemnisation_net_tous,
    NULLIF(json_extract_string(j, '$.montant_indemnisation_net_travaille'), '') AS t_montant_indemnisation_net_travaille,
    NULLIF(json_extract_string(j, '$.montant_indemnisation_net_travaille_pas'), '') AS t_montant_indemnisation_net_travaille_pas,
    NULLIF(json_extract_string(j, '$.nb_alloc'), '') AS t_nb_alloc,
    NULLIF(json_extract_string(j, '$.nb_indemnises'), '') AS t_nb_indemnises,
    NULLIF(json_extract_string(j, '$.nb_indemnises_aref'), '') AS t_nb_indemnises_aref,
    NULLIF(json_extract_string(j, '$.nb_indemnises_asp'), '') AS t_nb_indemnises_asp,
    NULLIF(json_extract_string(j, '$.nb_od'), '') AS t_nb_od,
    NULLIF(json_extract_string(j, '$.nb_od_ini'), '') AS t_nb_od_ini,
    NULLIF(json_extract_string(j, '$.nb_reprises'), '') AS t_nb_reprises,
    NULLIF(json_extract_string(j, '$.part_travail'), '') AS t_part_travail,
    NULLIF(json_extract_string(j, '$.part_travail_ind'), '') AS t_part_travail_ind,
    NULLIF(json_extract_string(j, '$.region'), '') AS t_region
  FROM b_all
),
b_typed AS (
  SELECT record_id, delivery_id, delivered_at, raw_data,
    CASE WHEN j IS NULL THEN 'bad_json'
      WHEN t_annee_mois IS NOT NULL AND NOT regexp_full_match(t_annee_mois, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
      WHEN (t_aj_moy IS NOT NULL AND NOT regexp_full_match(t_aj_moy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_depense IS NOT NULL AND NOT regexp_full_match(t_depense, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_duree_moy IS NOT NULL AND NOT regexp_full_match(t_duree_moy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_fdd IS NOT NULL AND NOT regexp_full_match(t_fdd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_montant_indemnisation_net_tous IS NOT NULL AND NOT regexp_full_match(t_montant_indemnisation_net_tous, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_montant_indemnisation_net_travaille IS NOT NULL AND NOT regexp_full_match(t_montant_indemnisation_net_travaille, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_montant_indemnisation_net_travaille_pas IS NOT NULL AND NOT regexp_full_match(t_montant_indemnisation_net_travaille_pas, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_alloc IS NOT NULL AND NOT regexp_full_match(t_nb_alloc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_indemnises IS NOT NULL AND NOT regexp_full_match(t_nb_indemnises, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_indemnises_aref IS NOT NULL AND NOT regexp_full_match(t_nb_indemnises_aref, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_indemnises_asp IS NOT NULL AND NOT regexp_full_match(t_nb_indemnises_asp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_od IS NOT NULL AND NOT regexp_full_match(t_nb_od, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_od_ini IS NOT NULL AND NOT regexp_full_match(t_nb_od_ini, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_reprises IS NOT NULL AND NOT regexp_full_match(t_nb_reprises, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_part_travail IS NOT NULL AND NOT regexp_full_match(t_part_travail, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_part_travail_ind IS NOT NULL AND NOT regexp_full_match(t_part_travail_ind, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_number' END AS reason,
    CASE WHEN j IS NULL THEN 'bad_json'
      WHEN (t_aj_moy IS NOT NULL AND NOT regexp_full_match(t_aj_moy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_depense IS NOT NULL AND NOT regexp_full_match(t_depense, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_duree_moy IS NOT NULL AND NOT regexp_full_match(t_duree_moy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_fdd IS NOT NULL AND NOT regexp_full_match(t_fdd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_montant_indemnisation_net_tous IS NOT NULL AND NOT regexp_full_match(t_montant_indemnisation_net_tous, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_montant_indemnisation_net_travaille IS NOT NULL AND NOT regexp_full_match(t_montant_indemnisation_net_travaille, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_montant_indemnisation_net_travaille_pas IS NOT NULL AND NOT regexp_full_match(t_montant_indemnisation_net_travaille_pas, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_alloc IS NOT NULL AND NOT regexp_full_match(t_nb_alloc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_indemnises IS NOT NULL AND NOT regexp_full_match(t_nb_indemnises, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_indemnises_aref IS NOT NULL AND NOT regexp_full_match(t_nb_indemnises_aref, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_indemnises_asp IS NOT NULL AND NOT regexp_full_match(t_nb_indemnises_asp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_od IS NOT NULL AND NOT regexp_full_match(t_nb_od, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_od_ini IS NOT NULL AND NOT regexp_full_match(t_nb_od_ini, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_nb_reprises IS NOT NULL AND NOT regexp_full_match(t_nb_reprises, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_part_travail IS NOT NULL AND NOT regexp_full_match(t_part_travail, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
      OR (t_part_travail_ind IS NOT NULL AND NOT regexp_full_match(t_part_travail_ind, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_number' END AS reason_text_months,
    TRY_CAST(CASE WHEN regexp_full_match(t_aj_moy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_aj_moy END AS DOUBLE) AS aj_moy,
    CASE WHEN regexp_full_match(t_annee_mois, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(t_annee_mois || '-01' AS DATE) END AS annee_mois,
    t_code_departement AS code_departement,
    t_departement AS departement,
    TRY_CAST(CASE WHEN regexp_full_match(t_depense, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_depense END AS DOUBLE) AS depense,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_duree_moy, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_duree_moy END AS DECIMAL(38,10)), 0) AS BIGINT) AS duree_moy,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_fdd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_fdd END AS DECIMAL(38,10)), 0) AS BIGINT) AS fdd,
    TRY_CAST(CASE WHEN regexp_full_match(t_montant_indemnisation_net_tous, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_montant_indemnisation_net_tous END AS DOUBLE) AS montant_indemnisation_net_tous,
    TRY_CAST(CASE WHEN regexp_full_match(t_montant_indemnisation_net_travaille, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_montant_indemnisation_net_travaille END AS DOUBLE) AS montant_indemnisation_net_travaille,
    TRY_CAST(CASE WHEN regexp_full_match(t_montant_indemnisation_net_travaille_pas, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_montant_indemnisation_net_travaille_pas END AS DOUBLE) AS montant_indemnisation_net_travaille_pas,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nb_alloc, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nb_alloc END AS DECIMAL(38,10)), 0) AS BIGINT) AS nb_alloc,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nb_indemnises, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nb_indemnises END AS DECIMAL(38,10)), 0) AS BIGINT) AS nb_indemnises,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nb_indemnises_aref, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nb_indemnises_aref END AS DECIMAL(38,10)), 0) AS BIGINT) AS nb_indemnises_aref,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nb_indemnises_asp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nb_indemnises_asp END AS DECIMAL(38,10)), 0) AS BIGINT) AS nb_indemnises_asp,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nb_od, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nb_od END AS DECIMAL(38,10)), 0) AS BIGINT) AS nb_od,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nb_od_ini, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nb_od_ini END AS DECIMAL(38,10)), 0) AS BIGINT) AS nb_od_ini,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nb_reprises, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nb_reprises END AS DECIMAL(38,10)), 0) AS BIGINT) AS nb_reprises,
    TRY_CAST(CASE WHEN regexp_full_match(t_part_travail, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_part_travail END AS DOUBLE) AS part_travail,
    TRY_CAST(CASE WHEN regexp_full_match(t_part_travail_ind, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_part_travail_ind END AS DOUBLE) AS part_travail_ind,
    t_region AS region
  FROM b_text
),
b_latest_id AS (
  SELECT delivery_id FROM benefit_records ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1
),
stg_benefits AS (
  SELECT aj_moy, annee_mois, code_departement, departement, depense, duree_moy, fdd, montant_indemnisation_net_tous, montant_indemnisation_net_travaille, montant_indemnisation_net_travaille_pas, nb_alloc, nb_indemnises, nb_indemnises_aref, nb_indemnises_asp, nb_od, nb_od_ini, nb_reprises, part_travail, part_travail_ind, region
  FROM b_typed WHERE reason IS NULL AND delivery_id = (SELECT delivery_id FROM b_latest_id)
),
stg_benefits_all AS (
  SELECT aj_moy, annee_mois, code_departement, departement, depense, duree_moy, fdd, montant_indemnisation_net_tous, montant_indemnisation_net_travaille, montant_indemnisation_net_travaille_pas, nb_alloc, nb_indemnises, nb_indemnises_aref, nb_indemnises_asp, nb_od, nb_od_ini, nb_reprises, part_travail, part_travail_ind, region
  FROM b_typed WHERE reason IS NULL
),
o_all AS (
  SELECT record_id, delivery_id, delivered_at, raw_data,
    CASE WHEN json_valid(raw_data) THEN CASE WHEN json_type(raw_data) = 'OBJECT' THEN CAST(raw_data AS JSON) END END AS j
  FROM offer_records
),
o_text AS (
  SELECT record_id, delivery_id, delivered_at, raw_data, j,
    NULLIF(json_extract_string(j, '$.code_departement'), '') AS t_code_departement,
    NULLIF(json_extract_string(j, '$.code_region'), '') AS t_code_region,
    NULLIF(json_extract_string(j, '$.date'), '') AS t_date,
    NULLIF(json_extract_string(j, '$.departement'), '') AS t_departement,
    NULLIF(json_extract_string(j, '$.nombre_d_offres_d_emploi'), '') AS t_nombre_d_offres_d_emploi,
    NULLIF(json_extract_string(j, '$.qualification'), '') AS t_qualification,
    NULLIF(json_extract_string(j, '$.region'), '') AS t_region,
    NULLIF(json_extract_string(j, '$.type_d_emploi'), '') AS t_type_d_emploi,
    NULLIF(json_extract_string(j, '$.type_d_offre_d_emploi'), '') AS t_type_d_offre_d_emploi,
    NULLIF(json_extract_string(j, '$.type_de_donnees'), '') AS t_type_de_donnees
  FROM o_all
),
o_typed AS (
  SELECT record_id, delivery_id, delivered_at, raw_data,
    CASE WHEN j IS NULL THEN 'bad_json'
      WHEN t_date IS NOT NULL AND NOT regexp_full_match(t_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
      WHEN (t_nombre_d_offres_d_emploi IS NOT NULL AND NOT regexp_full_match(t_nombre_d_offres_d_emploi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_number' END AS reason,
    CASE WHEN j IS NULL THEN 'bad_json'
      WHEN (t_nombre_d_offres_d_emploi IS NOT NULL AND NOT regexp_full_match(t_nombre_d_offres_d_emploi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_number' END AS reason_text_months,
    t_code_departement AS code_departement,
    t_code_region AS code_region,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(t_date || '-01' AS DATE) END AS date,
    t_departement AS departement,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nombre_d_offres_d_emploi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nombre_d_offres_d_emploi END AS DECIMAL(38,10)), 0) AS BIGINT) AS nombre_d_offres_d_emploi,
    t_qualification AS qualification,
    t_region AS region,
    t_type_d_emploi AS type_d_emploi,
    t_type_d_offre_d_emploi AS type_d_offre_d_emploi,
    t_type_de_donnees AS type_de_donnees
  FROM o_text
),
o_latest_id AS (
  SELECT delivery_id FROM offer_records ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1
),
stg_offers AS (
  SELECT code_departement, code_region, date, departement, nombre_d_offres_d_emploi, qualification, region, type_d_emploi, type_d_offre_d_emploi, type_de_donnees
  FROM o_typed WHERE reason IS NULL AND delivery_id = (SELECT delivery_id FROM o_latest_id)
),
stg_offers_all AS (
  SELECT code_departement, code_region, date, departement, nombre_d_offres_d_emploi, qualification, region, type_d_emploi, type_d_offre_d_emploi, type_de_donnees
  FROM o_typed WHERE reason IS NULL
),
j_all AS (
  SELECT record_id, delivery_id, delivered_at, raw_data,
    CASE WHEN json_valid(raw_data) THEN CASE WHEN json_type(raw_data) = 'OBJECT' THEN CAST(raw_data AS JSON) END END AS j
  FROM jobseeker_records
),
j_text AS (
  SELECT record_id, delivery_id, delivered_at, raw_data, j,
    NULLIF(json_extract_string(j, '$.age_detaille'), '') AS t_age_detaille,
    NULLIF(json_extract_string(j, '$.categorie'), '') AS t_categorie,
    NULLIF(json_extract_string(j, '$.champ'), '') AS t_champ,
    NULLIF(json_extract_string(j, '$.date'), '') AS t_date,
    NULLIF(json_extract_string(j, '$.nombre_de_demandeurs_d_emploi'), '') AS t_nombre_de_demandeurs_d_emploi,
    NULLIF(json_extract_string(j, '$.type_de_donnees'), '') AS t_type_de_donnees
  FROM j_all
),
j_typed AS (
  SELECT record_id, delivery_id, delivered_at, raw_data,
    CASE WHEN j IS NULL THEN 'bad_json'
      WHEN t_date IS NOT NULL AND NOT regexp_full_match(t_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
      WHEN (t_nombre_de_demandeurs_d_emploi IS NOT NULL AND NOT regexp_full_match(t_nombre_de_demandeurs_d_emploi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_number' END AS reason,
    CASE WHEN j IS NULL THEN 'bad_json'
      WHEN (t_nombre_de_demandeurs_d_emploi IS NOT NULL AND NOT regexp_full_match(t_nombre_de_demandeurs_d_emploi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad_number' END AS reason_text_months,
    t_age_detaille AS age_detaille,
    t_categorie AS categorie,
    t_champ AS champ,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(t_date || '-01' AS DATE) END AS date,
    CAST(round(TRY_CAST(CASE WHEN regexp_full_match(t_nombre_de_demandeurs_d_emploi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN t_nombre_de_demandeurs_d_emploi END AS DECIMAL(38,10)), 0) AS BIGINT) AS nombre_de_demandeurs_d_emploi,
    t_type_de_donnees AS type_de_donnees
  FROM j_text
),
j_latest_id AS (
  SELECT delivery_id FROM jobseeker_records ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1
),
stg_jobseekers AS (
  SELECT age_detaille, categorie, champ, date, nombre_de_demandeurs_d_emploi, type_de_donnees
  FROM j_typed WHERE reason IS NULL AND delivery_id = (SELECT delivery_id FROM j_latest_id)
),
stg_jobseekers_all AS (
  SELECT age_detaille, categorie, champ, date, nombre_de_demandeurs_d_emploi, type_de_donnees
  FROM j_typed WHERE reason IS NULL
),
stg_text_months AS (
  SELECT t.aj_moy, x.t_annee_mois AS annee_mois, t.code_departement, t.departement, t.depense, t.duree_moy, t.fdd,
    t.montant_indemnisation_net_tous, t.montant_indemnisation_net_travaille, t.montant_indemnisation_net_travaille_pas,
    t.nb_alloc, t.nb_indemnises, t.nb_indemnises_aref, t.nb_indemnises_asp, t.nb_od, t.nb_od_ini, t.nb_reprises,
    t.part_travail, t.part_travail_ind, t.region
  FROM b_typed t JOIN b_text x USING (record_id)
  WHERE t.reason_text_months IS NULL AND t.delivery_id = (SELECT delivery_id FROM b_latest_id)
),
c_latest_id AS (
  SELECT delivery_id FROM census_observations ORDER BY delivered_at DESC, delivery_id DESC LIMIT 1
),
stg_population_all AS (
  SELECT dimensions.AGE AS age, dimensions.GEO AS geo, dimensions.RP_MEASURE AS rp_measure,
    dimensions.SEX AS sex, dimensions.TIME_PERIOD AS time_period,
    measures.OBS_VALUE_NIVEAU."value" AS obs_value_niveau, delivery_id
  FROM census_observations
),
stg_population AS (
  SELECT age, geo, rp_measure, sex, time_period, obs_value_niveau
  FROM stg_population_all WHERE delivery_id = (SELECT delivery_id FROM c_latest_id)
)
,
active_population AS (
  SELECT geo AS code_departement, TRY_CAST(time_period AS INTEGER) AS annee,
    sum(obs_value_niveau) AS population_active
  FROM stg_population
  WHERE age IN ('Y15T24', 'Y25T54', 'Y55T64') AND sex = '_T'
  GROUP BY geo, time_period
),
claimant_rate AS (
  SELECT b.annee_mois, b.code_departement, b.departement, b.region, b.nb_alloc, b.nb_indemnises,
    b.nb_od, b.nb_reprises, b.aj_moy, b.depense, b.duree_moy, p.population_active,
    CAST(round(CAST(b.nb_alloc / NULLIF(p.population_active, 0) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE)
      AS taux_chomage_indemnise
  FROM stg_benefits b
  LEFT JOIN active_population p
    ON b.code_departement = p.code_departement AND year(b.annee_mois) = p.annee
),
offer_density AS (
  SELECT o.*, p.population_active,
    CAST(round(CAST(o.nb_offres_collectees / NULLIF(p.population_active, 0) * 1000 AS DECIMAL(38,10)), 4) AS DOUBLE)
      AS offres_pour_1000_actifs
  FROM (
    SELECT date, code_departement, departement, code_region, region, type_d_emploi, qualification,
      CAST(sum(nombre_d_offres_d_emploi) AS BIGINT) AS nb_offres_collectees
    FROM stg_offers
    WHERE type_d_offre_d_emploi = 'Offres d''emploi collectées'
      AND type_d_emploi IS NOT NULL AND type_d_emploi <> 'Total'
    GROUP BY date, code_departement, departement, code_region, region, type_d_emploi, qualification
  ) o
  LEFT JOIN active_population p
    ON o.code_departement = p.code_departement AND year(o.date) = p.annee
),
dim_territory AS (
  SELECT code_departement, departement, code_region, region FROM (
    SELECT *, row_number() OVER (
      PARTITION BY code_departement
      ORDER BY code_region ASC NULLS LAST, departement ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT code_departement, departement, code_region, region
          FROM stg_offers WHERE code_departement IS NOT NULL)
  ) WHERE rn = 1
),
offers_per_month AS (
  SELECT code_departement, date, sum(nb_offres_collectees) AS nb_offres
  FROM offer_density
  WHERE code_departement IS NOT NULL AND date IS NOT NULL
  GROUP BY code_departement, date
)
, imbalance_groups AS (
  SELECT c.annee_mois, c.code_departement, c.nb_alloc, c.taux_chomage_indemnise, c.population_active,
    CAST(sum(s.nb_offres) AS BIGINT) AS nb_offres
  FROM claimant_rate c
  LEFT JOIN offers_per_month s ON c.code_departement = s.code_departement AND c.annee_mois = s.date
  GROUP BY c.annee_mois, c.code_departement, c.nb_alloc, c.taux_chomage_indemnise, c.population_active
),
imbalance_mart AS (
SELECT g.annee_mois, g.code_departement, d.departement, d.code_region, d.region, g.nb_alloc, g.nb_offres,
  g.taux_chomage_indemnise, g.population_active,
  CAST(round(CAST(g.nb_alloc / NULLIF(g.nb_offres, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS ratio_demandeurs_offres,
  CAST(round(CAST(g.nb_alloc / NULLIF(g.nb_offres, 0) * (1 + g.taux_chomage_indemnise / 100) AS DECIMAL(38,10)), 4) AS DOUBLE)
    AS score_desequilibre
FROM imbalance_groups g JOIN dim_territory d ON g.code_departement = d.code_departement
)
, evolution_groups AS (
  SELECT c.annee_mois, c.code_departement, c.nb_alloc, c.nb_od, c.nb_reprises, c.taux_chomage_indemnise,
    c.population_active, CAST(sum(s.nb_offres) AS BIGINT) AS nb_offres_collectees
  FROM claimant_rate c
  LEFT JOIN offers_per_month s ON c.code_departement = s.code_departement AND c.annee_mois = s.date
  GROUP BY c.annee_mois, c.code_departement, c.nb_alloc, c.nb_od, c.nb_reprises, c.taux_chomage_indemnise,
    c.population_active
), evolution_previous AS (
  SELECT g.*, d.departement, d.code_region, d.region,
    lag(g.nb_alloc) OVER (PARTITION BY g.code_departement ORDER BY g.annee_mois ASC NULLS LAST,
      g.nb_alloc ASC NULLS LAST, g.nb_od ASC NULLS LAST, g.nb_reprises ASC NULLS LAST) AS nb_alloc_mois_precedent
  FROM evolution_groups g JOIN dim_territory d ON g.code_departement = d.code_departement
),
evolution_mart AS (
SELECT annee_mois, code_departement, departement, code_region, region, nb_alloc, nb_od, nb_reprises,
  taux_chomage_indemnise, population_active, nb_offres_collectees,
  CAST(round(CAST(nb_offres_collectees / NULLIF(population_active, 0) * 1000 AS DECIMAL(38,10)), 4) AS DOUBLE)
    AS offres_pour_1000_actifs,
  nb_alloc_mois_precedent,
  CAST(round(CAST((nb_alloc - nb_alloc_mois_precedent) / NULLIF(nb_alloc_mois_precedent, 0) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE)
    AS evolution_alloc_pct
FROM evolution_previous
)
, snapshot_claims AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code_departement ORDER BY annee_mois DESC NULLS FIRST,
      nb_alloc DESC NULLS LAST, nb_indemnises DESC NULLS LAST, depense DESC NULLS LAST) AS rn
    FROM claimant_rate) WHERE rn = 1
), snapshot_offer_totals AS (
  SELECT code_departement, date, CAST(sum(nb_offres_collectees) AS BIGINT) AS total
  FROM offer_density GROUP BY code_departement, date
), snapshot_offers AS (
  SELECT code_departement, total FROM (
    SELECT *, row_number() OVER (PARTITION BY code_departement ORDER BY date DESC NULLS FIRST) AS rn
    FROM snapshot_offer_totals) WHERE rn = 1
),
snapshot_mart AS (
SELECT c.code_departement, d.departement, d.code_region, d.region, c.annee_mois AS derniere_periode,
  c.population_active, c.nb_alloc, c.nb_indemnises, c.taux_chomage_indemnise, c.aj_moy, c.depense,
  o.total AS nb_offres_dernier_mois
FROM snapshot_claims c
JOIN dim_territory d ON c.code_departement = d.code_departement
LEFT JOIN snapshot_offers o ON c.code_departement = o.code_departement
)
