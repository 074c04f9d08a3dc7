SELECT 'stg_jobseekers' AS table_name, 'categorie' AS column_name, categorie AS value, count(*) AS n_records
FROM stg_jobseekers WHERE categorie NOT IN ('A', 'B', 'C', 'D', 'E', 'ABC', 'ABCDE') GROUP BY 3
UNION ALL SELECT 'stg_offers', 'type_d_offre_d_emploi', type_d_offre_d_emploi, count(*) FROM stg_offers
WHERE type_d_offre_d_emploi NOT IN ('Offres d''emploi collectées', 'Offres d''emploi satisfaites') GROUP BY 3
UNION ALL SELECT 'stg_offers', 'type_d_emploi', type_d_emploi, count(*) FROM stg_offers
WHERE type_d_emploi NOT IN ('Emplois durables (plus de 6 mois)', 'Emplois temporaires (1 à 6 mois)',
  'Emplois occasionnels (moins d''1 mois)', 'Total') GROUP BY 3
UNION ALL SELECT 'stg_population', 'age', age, count(*) FROM stg_population
WHERE age NOT IN ('Y_LT15', 'Y15T24', 'Y25T54', 'Y55T64', 'Y_GE65', 'Y_LT20', 'Y20T64', 'Y25T39', 'Y40T54', 'Y65T79', 'Y_GE80', '_T')
GROUP BY 3
UNION ALL SELECT 'stg_population', 'sex', sex, count(*) FROM stg_population WHERE sex NOT IN ('M', 'F', 'T', '_T') GROUP BY 3
