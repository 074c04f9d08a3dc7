SELECT annee_mois, code_departement, nb_alloc, population_active, taux_chomage_indemnise
FROM claimant_rate WHERE taux_chomage_indemnise < 0 OR taux_chomage_indemnise > 50
