, cells AS (
  SELECT code_departement, date, type_d_emploi, qualification, coalesce(sum(nb_offres_collectees), 0) AS e
  FROM offer_density WHERE code_departement IS NOT NULL AND date IS NOT NULL
  GROUP BY code_departement, date, type_d_emploi, qualification
), territories AS (
  SELECT DISTINCT a.code_departement, a.date FROM cells a
  JOIN cells b ON a.code_departement = b.code_departement AND b.date = a.date - INTERVAL 12 MONTH
), pairs AS (
  SELECT t.code_departement, t.date, type_d_emploi, qualification,
    sum(CASE WHEN c.date = t.date THEN e ELSE 0 END) AS e1, sum(CASE WHEN c.date < t.date THEN e ELSE 0 END) AS e0
  FROM territories t JOIN cells c ON c.code_departement = t.code_departement AND c.date IN (t.date, t.date - INTERVAL 12 MONTH)
  GROUP BY ALL
), growth AS (
  SELECT *, coalesce(CAST(sum(e1) OVER (PARTITION BY date) AS DOUBLE) / nullif(sum(e0) OVER (PARTITION BY date), 0) - 1, 0) AS g,
    coalesce(CAST(sum(e1) OVER (PARTITION BY date, type_d_emploi, qualification) AS DOUBLE)
      / nullif(sum(e0) OVER (PARTITION BY date, type_d_emploi, qualification), 0) - 1, 0) AS s
  FROM pairs
)
SELECT code_departement, date, CAST(sum(e1) AS BIGINT) AS nb_offres, CAST(sum(e0) AS BIGINT) AS nb_offres_an_avant,
  CAST(sum(e1) - sum(e0) AS BIGINT) AS evolution, round(sum(e0 * g), 6) AS effet_national,
  round(sum(e0 * (s - g)), 6) AS effet_structure, round(sum(e1 - e0 * (1 + s)), 6) AS effet_local
FROM growth GROUP BY code_departement, date
