SELECT code_departement, date,
  CAST(sum(CASE WHEN type_d_offre_d_emploi = 'Offres d''emploi collectées' THEN nombre_d_offres_d_emploi END) AS BIGINT) AS collected,
  CAST(sum(CASE WHEN type_d_offre_d_emploi = 'Offres d''emploi satisfaites' THEN nombre_d_offres_d_emploi END) AS BIGINT) AS filled,
  CAST(round(CAST(
    sum(CASE WHEN type_d_offre_d_emploi = 'Offres d''emploi satisfaites' THEN nombre_d_offres_d_emploi END)
    / NULLIF(sum(CASE WHEN type_d_offre_d_emploi = 'Offres d''emploi collectées' THEN nombre_d_offres_d_emploi END), 0)
    AS DECIMAL(38,10)), 4) AS DOUBLE) AS fill_rate
FROM stg_offers
WHERE code_departement IS NOT NULL AND date IS NOT NULL AND type_d_emploi IS NOT NULL AND type_d_emploi <> 'Total'
  AND type_d_offre_d_emploi IN ('Offres d''emploi collectées', 'Offres d''emploi satisfaites')
GROUP BY code_departement, date
