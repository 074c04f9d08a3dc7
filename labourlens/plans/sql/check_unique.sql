SELECT 'dim_territory' AS table_name, 'code_departement' AS column_name, code_departement AS value, count(*) AS n_rows
FROM dim_territory WHERE code_departement IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'dim_age_band', 'code_tranche_age', age, count(*) FROM (SELECT DISTINCT age FROM stg_population)
WHERE age IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'territory_snapshot', 'code_departement', code_departement, count(*) FROM snapshot_mart
WHERE code_departement IS NOT NULL GROUP BY 3 HAVING count(*) > 1
