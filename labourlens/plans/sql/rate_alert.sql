SELECT departement, taux_chomage_indemnise,
  departement || ': ' || printf('%.1f', CAST(round(CAST(taux_chomage_indemnise AS DECIMAL(38,10)), 1) AS DOUBLE)) || '%' AS message
FROM snapshot_mart
WHERE taux_chomage_indemnise > 12
ORDER BY taux_chomage_indemnise DESC, departement ASC
