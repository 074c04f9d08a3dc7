, dr_deliveries AS (SELECT delivery_id, max(delivered_at) AS t FROM benefit_records GROUP BY delivery_id),
dr_ranked AS (SELECT delivery_id, row_number() OVER (ORDER BY t DESC, delivery_id DESC) AS rk FROM dr_deliveries),
dr_rows AS (
  SELECT t.code_departement, t.annee_mois, t.nb_alloc, r.rk
  FROM b_typed t JOIN dr_ranked r USING (delivery_id)
  WHERE r.rk <= 2 AND t.reason IS NULL AND t.code_departement IS NOT NULL AND t.annee_mois IS NOT NULL
    AND (SELECT count(*) FROM dr_ranked) >= 2
), dr_keys AS (
  SELECT code_departement, annee_mois,
    max(nb_alloc) FILTER (WHERE rk = 2) AS prev, max(nb_alloc) FILTER (WHERE rk = 1) AS latest,
    bool_or(rk = 1) AS in_l, bool_or(rk = 2) AS in_p
  FROM dr_rows GROUP BY code_departement, annee_mois
), dr_status AS (
  SELECT *, CASE WHEN in_l AND NOT in_p THEN 'added' WHEN in_p AND NOT in_l THEN 'removed'
    WHEN prev IS DISTINCT FROM latest THEN 'revised' END AS status
  FROM dr_keys
)
SELECT code_departement, annee_mois, CAST(prev AS BIGINT) AS nb_alloc_previous, CAST(latest AS BIGINT) AS nb_alloc_latest, status
FROM dr_status WHERE status IS NOT NULL
