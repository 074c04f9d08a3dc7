, claim_months AS (
  SELECT code_departement, annee_mois AS month, bool_or(taux_chomage_indemnise IS NOT NULL) AS has_rate
  FROM claimant_rate WHERE code_departement IS NOT NULL AND annee_mois IS NOT NULL
  GROUP BY code_departement, annee_mois
), offer_months AS (
  SELECT DISTINCT code_departement, date AS month
  FROM offer_density WHERE code_departement IS NOT NULL AND date IS NOT NULL
), months AS (
  SELECT coalesce(c.code_departement, o.code_departement) AS code_departement, coalesce(c.month, o.month) AS month,
    c.month IS NOT NULL AS has_c, o.month IS NOT NULL AS has_o, coalesce(c.has_rate, false) AS has_rate
  FROM claim_months c FULL OUTER JOIN offer_months o ON c.code_departement = o.code_departement AND c.month = o.month
)
SELECT m.code_departement,
  m.code_departement IN (SELECT code_departement FROM dim_territory) AS in_dim_territory,
  count(*) FILTER (WHERE has_c) AS n_claimant_months,
  count(*) FILTER (WHERE has_o) AS n_offer_months,
  count(*) FILTER (WHERE has_c AND has_o) AS n_both,
  count(*) FILTER (WHERE has_c AND NOT has_o) AS n_claimant_only,
  count(*) FILTER (WHERE has_o AND NOT has_c) AS n_offer_only,
  count(*) FILTER (WHERE has_c AND has_rate) AS n_claimant_months_with_rate,
  min(month) AS first_month, max(month) AS last_month
FROM months m
GROUP BY m.code_departement
