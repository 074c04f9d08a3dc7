, drift_records AS (
  SELECT 'benefits' AS feed, j FROM b_all WHERE j IS NOT NULL AND delivery_id = (SELECT delivery_id FROM b_latest_id)
  UNION ALL SELECT 'offers' AS feed, j FROM o_all WHERE j IS NOT NULL AND delivery_id = (SELECT delivery_id FROM o_latest_id)
  UNION ALL SELECT 'jobseekers' AS feed, j FROM j_all WHERE j IS NOT NULL AND delivery_id = (SELECT delivery_id FROM j_latest_id)
), drift_counts AS (
  SELECT feed, count(*) AS n_records FROM drift_records GROUP BY feed
), drift_entries AS (
  SELECT feed, j, unnest(json_keys(j)) AS json_key FROM drift_records
), drift_present AS (
  SELECT feed, json_key, count(*) AS n_with_key,
    count(*) FILTER (WHERE coalesce(json_extract_string(j, '$."' || json_key || '"'), '') <> '') AS n_filled
  FROM drift_entries GROUP BY feed, json_key
), drift_declared AS (
  SELECT * FROM (VALUES
    ('benefits', 'aj_moy'),
    ('benefits', 'annee_mois'),
    ('benefits', 'code_departement'),
    ('benefits', 'departement'),
    ('benefits', 'depense'),
    ('benefits', 'duree_moy'),
    ('benefits', 'fdd'),
    ('benefits', 'montant_indemnisation_net_tous'),
    ('benefits', 'montant_indemnisation_net_travaille'),
    ('benefits', 'montant_indemnisation_net_travaille_pas'),
    ('benefits', 'nb_alloc'),
    ('benefits', 'nb_indemnises'),
    ('benefits', 'nb_indemnises_aref'),
    ('benefits', 'nb_indemnises_asp'),
    ('benefits', 'nb_od'),
    ('benefits', 'nb_od_ini'),
    ('benefits', 'nb_reprises'),
    ('benefits', 'part_travail'),
    ('benefits', 'part_travail_ind'),
    ('benefits', 'region'),
    ('offers', 'code_departement'),
    ('offers', 'code_region'),
    ('offers', 'date'),
    ('offers', 'departement'),
    ('offers', 'nombre_d_offres_d_emploi'),
    ('offers', 'qualification'),
    ('offers', 'region'),
    ('offers', 'type_d_emploi'),
    ('offers', 'type_d_offre_d_emploi'),
    ('offers', 'type_de_donnees'),
    ('jobseekers', 'age_detaille'),
    ('jobseekers', 'categorie'),
    ('jobseekers', 'champ'),
    ('jobseekers', 'date'),
    ('jobseekers', 'nombre_de_demandeurs_d_emploi'),
    ('jobseekers', 'type_de_donnees')
  ) AS t(feed, json_key)
), drift_keys AS (
  SELECT feed, json_key FROM drift_present UNION SELECT feed, json_key FROM drift_declared
)
SELECT k.feed, k.json_key,
  CASE WHEN d.json_key IS NOT NULL THEN 'declared'
    WHEN k.feed = 'benefits' AND k.json_key IN ('geo_departement', 'geo_centre') THEN 'dropped'
    ELSE 'unknown' END AS status,
  n.n_records, CAST(coalesce(p.n_with_key, 0) AS BIGINT) AS n_with_key,
  CAST(n.n_records - coalesce(p.n_filled, 0) AS BIGINT) AS n_null
FROM drift_keys k
JOIN drift_counts n ON n.feed = k.feed
LEFT JOIN drift_present p ON p.feed = k.feed AND p.json_key = k.json_key
LEFT JOIN drift_declared d ON d.feed = k.feed AND d.json_key = k.json_key
