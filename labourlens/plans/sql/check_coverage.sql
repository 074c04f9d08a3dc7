SELECT CAST(1 AS INTEGER) AS erreur
WHERE (SELECT count(DISTINCT code_departement) FROM snapshot_mart) < 96
