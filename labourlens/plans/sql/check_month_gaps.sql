SELECT code_departement, annee_mois, mois_precedent FROM (
  SELECT code_departement, annee_mois,
    lag(annee_mois) OVER (PARTITION BY code_departement ORDER BY annee_mois ASC NULLS LAST,
      nb_alloc ASC NULLS LAST, nb_od ASC NULLS LAST, nb_reprises ASC NULLS LAST) AS mois_precedent
  FROM evolution_mart
) WHERE 12 * (year(annee_mois) - year(mois_precedent)) + (month(annee_mois) - month(mois_precedent)) > 1
