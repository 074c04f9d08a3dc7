SELECT code_departement, count(*) AS n_rows
FROM stg_benefits
WHERE code_departement IS NOT NULL
  AND code_departement NOT IN (SELECT code_departement FROM dim_territory WHERE code_departement IS NOT NULL)
GROUP BY code_departement
