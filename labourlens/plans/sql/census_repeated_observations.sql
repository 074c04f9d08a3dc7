SELECT delivery_id, dimensions.AGE AS age, dimensions.GEO AS geo, dimensions.RP_MEASURE AS rp_measure,
  dimensions.SEX AS sex, dimensions.TIME_PERIOD AS time_period,
  count(*) AS n_copies, count(DISTINCT measures.OBS_VALUE_NIVEAU."value") AS n_values
FROM census_observations
GROUP BY ALL
HAVING count(*) > 1
