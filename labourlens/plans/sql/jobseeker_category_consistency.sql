, category_pivot AS (
  SELECT date, type_de_donnees, champ, age_detaille,
    CAST(sum(CASE WHEN categorie = 'A' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_a,
    CAST(sum(CASE WHEN categorie = 'B' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_b,
    CAST(sum(CASE WHEN categorie = 'C' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_c,
    CAST(sum(CASE WHEN categorie = 'D' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_d,
    CAST(sum(CASE WHEN categorie = 'E' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_e,
    CAST(sum(CASE WHEN categorie = 'ABC' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_abc,
    CAST(sum(CASE WHEN categorie = 'ABCDE' THEN nombre_de_demandeurs_d_emploi END) AS BIGINT) AS cat_abcde
  FROM (SELECT DISTINCT * FROM stg_jobseekers WHERE date IS NOT NULL)
  GROUP BY date, type_de_donnees, champ, age_detaille
), sums AS (
  SELECT *, cat_a + cat_b + cat_c AS sum_abc, cat_abc + cat_d + cat_e AS sum_abcde FROM category_pivot
)
SELECT date, type_de_donnees, champ, age_detaille, cat_abc, sum_abc, cat_abcde, sum_abcde
FROM sums
WHERE (sum_abc IS NOT NULL AND cat_abc IS NOT NULL AND cat_abc <> sum_abc)
   OR (sum_abcde IS NOT NULL AND cat_abcde IS NOT NULL AND cat_abcde <> sum_abcde)
