, pl_deliveries AS (
  SELECT 'benefits' AS feed, delivery_id, max(delivered_at) AS t FROM benefit_records GROUP BY delivery_id
  UNION ALL SELECT 'offers', delivery_id, max(delivered_at) FROM offer_records GROUP BY delivery_id
  UNION ALL SELECT 'jobseekers', delivery_id, max(delivered_at) FROM jobseeker_records GROUP BY delivery_id
  UNION ALL SELECT 'census', delivery_id, max(delivered_at) FROM census_observations GROUP BY delivery_id
)
SELECT feed, delivery_id, 'hourly' AS frequency, strftime(t, '%Y%m%d_%H') AS label,
  strftime(t, 'year=%Y/month=%m/day=%d/hour=%H') AS partition_path FROM pl_deliveries
UNION ALL SELECT feed, delivery_id, 'daily', strftime(t, '%Y%m%d'), strftime(t, 'year=%Y/month=%m/day=%d') FROM pl_deliveries
UNION ALL SELECT feed, delivery_id, 'weekly', strftime(t, '%Y_W%W'),
  'year=' || strftime(t, '%Y') || '/week=' || lpad(CAST(weekofyear(t) AS VARCHAR), 2, '0') FROM pl_deliveries
UNION ALL SELECT feed, delivery_id, 'monthly', strftime(t, '%Y%m'), strftime(t, 'year=%Y/month=%m') FROM pl_deliveries
UNION ALL SELECT feed, delivery_id, 'quarterly', strftime(t, '%Y') || '_Q' || CAST(quarter(t) AS VARCHAR),
  'year=' || strftime(t, '%Y') || '/quarter=Q' || CAST(quarter(t) AS VARCHAR) FROM pl_deliveries
UNION ALL SELECT feed, delivery_id, 'yearly', strftime(t, '%Y'), strftime(t, 'year=%Y') FROM pl_deliveries
