, spellings AS (
  SELECT code_departement, 'benefits' AS source, departement, region FROM stg_benefits WHERE code_departement IS NOT NULL
  UNION ALL
  SELECT code_departement, 'offers', departement, region FROM stg_offers WHERE code_departement IS NOT NULL
)
SELECT s.code_departement, s.source, s.departement, s.region, count(*) AS n_rows,
  coalesce(any_value(s.departement = d.departement), false) AS is_dimension_name
FROM spellings s LEFT JOIN dim_territory d ON s.code_departement = d.code_departement
GROUP BY s.code_departement, s.source, s.departement, s.region
