SELECT 'stg_jobseekers' AS table_name, 'categorie' AS column_name, categorie AS value, count(*) AS n_records FROM stg_jobseekers GROUP BY 3
UNION ALL SELECT 'stg_offers', 'type_d_offre_d_emploi', type_d_offre_d_emploi, count(*) FROM stg_offers GROUP BY 3
UNION ALL SELECT 'stg_offers', 'type_d_emploi', type_d_emploi, count(*) FROM stg_offers GROUP BY 3
UNION ALL SELECT 'stg_offers', 'qualification', qualification, count(*) FROM stg_offers GROUP BY 3
UNION ALL SELECT 'stg_population', 'age', age, count(*) FROM stg_population GROUP BY 3
UNION ALL SELECT 'stg_population', 'sex', sex, count(*) FROM stg_population GROUP BY 3
UNION ALL SELECT 'stg_population', 'rp_measure', rp_measure, count(*) FROM stg_population GROUP BY 3
