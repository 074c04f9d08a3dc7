, spike_rows AS (SELECT * FROM stg_benefits WHERE code_departement IS NOT NULL AND nb_alloc IS NOT NULL),
spike_medians AS (
  SELECT code_departement, CAST(quantile_disc(nb_alloc, 0.5) AS DOUBLE) AS median_nb_alloc
  FROM spike_rows GROUP BY code_departement
)
SELECT r.code_departement, r.annee_mois, r.nb_alloc, m.median_nb_alloc,
  CAST(round(CAST(r.nb_alloc / NULLIF(m.median_nb_alloc, 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS ratio_to_median
FROM spike_rows r JOIN spike_medians m USING (code_departement)
WHERE r.nb_alloc > 10 * m.median_nb_alloc
