, ou_cells AS (
  SELECT code_departement, date, type_d_offre_d_emploi, type_d_emploi, qualification, type_de_donnees, delivery_id,
    max(delivered_at) AS delivered_at, max(nombre_d_offres_d_emploi) AS nombre_d_offres_d_emploi,
    min(departement) AS departement, min(code_region) AS code_region, min(region) AS region
  FROM o_typed WHERE reason IS NULL AND code_departement IS NOT NULL AND date IS NOT NULL
  GROUP BY code_departement, date, type_d_offre_d_emploi, type_d_emploi, qualification, type_de_donnees, delivery_id
)
SELECT code_departement, date, type_d_offre_d_emploi, type_d_emploi, qualification, type_de_donnees,
  nombre_d_offres_d_emploi, departement, code_region, region, delivery_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY code_departement, date, type_d_offre_d_emploi, type_d_emploi, qualification,
    type_de_donnees ORDER BY delivered_at DESC, delivery_id DESC) AS rn
  FROM ou_cells
) WHERE rn = 1
