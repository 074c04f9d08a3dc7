SELECT CASE WHEN length(geo) = 2 OR (length(geo) = 3 AND starts_with(geo, '97')) THEN 'departement'
    WHEN length(geo) = 5 THEN 'commune' ELSE 'other' END AS geo_level,
  time_period,
  count(DISTINCT geo) AS n_geo,
  count(*) AS n_observations,
  count(*) FILTER (WHERE obs_value_niveau IS NULL) AS n_null_values
FROM stg_population
GROUP BY 1, 2
