, sa_deliveries AS (
  SELECT 'benefits' AS feed, delivery_id, max(delivered_at) AS delivered_at, count(*) AS n_records FROM benefit_records GROUP BY delivery_id
  UNION ALL SELECT 'offers', delivery_id, max(delivered_at), count(*) FROM offer_records GROUP BY delivery_id
  UNION ALL SELECT 'jobseekers', delivery_id, max(delivered_at), count(*) FROM jobseeker_records GROUP BY delivery_id
  UNION ALL SELECT 'census', delivery_id, max(delivered_at), count(*) FROM census_observations GROUP BY delivery_id
)
SELECT feed, delivery_id, strftime(delivered_at, '%Y%m%d_%H%M%S') AS snapshot, delivered_at,
  row_number() OVER (PARTITION BY feed ORDER BY delivered_at DESC, delivery_id DESC) = 1 AS is_current,
  n_records
FROM sa_deliveries
