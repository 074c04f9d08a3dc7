SELECT 'offers' AS feed, code_departement AS code, strftime(date, '%Y-%m-%d') AS period,
  CAST(nombre_d_offres_d_emploi AS DOUBLE) AS value
FROM stg_offers WHERE year(date) = 2021
UNION ALL
SELECT 'benefits', code_departement, annee_mois, CAST(nb_alloc AS DOUBLE)
FROM stg_text_months WHERE starts_with(annee_mois, '2021')
UNION ALL
SELECT 'census', geo, time_period, obs_value_niveau
FROM stg_population WHERE time_period BETWEEN '2021' AND '2021'
