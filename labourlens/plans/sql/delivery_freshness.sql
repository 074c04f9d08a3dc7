, fresh_rows AS (
  SELECT 'benefits' AS feed, delivery_id, delivered_at, t_annee_mois AS month_text FROM b_text
  UNION ALL SELECT 'offers', delivery_id, delivered_at, t_date FROM o_text
  UNION ALL SELECT 'jobseekers', delivery_id, delivered_at, t_date FROM j_text
), fresh AS (
  SELECT feed, delivery_id, max(delivered_at) AS delivered_at,
    max(CASE WHEN regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])') THEN CAST(month_text || '-01' AS DATE) END)
      AS latest_month,
    count(*) AS n_records
  FROM fresh_rows GROUP BY feed, delivery_id
)
SELECT feed, delivery_id, delivered_at, latest_month, n_records,
  CAST(12 * (year(delivered_at) - year(latest_month)) + (month(delivered_at) - month(latest_month)) AS INTEGER) AS lag_months
FROM fresh
