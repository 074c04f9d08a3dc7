SELECT annee_mois, code_departement, departement, region, nb_alloc, nb_indemnises, depense,
  strftime(annee_mois, '%Y') AS year, strftime(annee_mois, '%m') AS month
FROM stg_benefits
