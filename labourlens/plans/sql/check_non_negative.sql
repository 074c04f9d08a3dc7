SELECT annee_mois, code_departement, nb_alloc, nb_offres, score_desequilibre
FROM imbalance_mart WHERE score_desequilibre < 0
