, cells AS (
  SELECT geo, time_period, age, sex, sum(obs_value_niveau) AS population
  FROM stg_population
  WHERE rp_measure = 'POP' AND sex IN ('M', 'F') AND age IN ('Y_LT15', 'Y15T24', 'Y25T54', 'Y55T64', 'Y_GE65')
  GROUP BY geo, time_period, age, sex
)
SELECT geo, time_period, age, sex, population,
  CAST(round(CAST(population / NULLIF(sum(population) OVER (PARTITION BY geo, time_period), 0) AS DECIMAL(38,10)), 6) AS DOUBLE)
    AS share
FROM cells
