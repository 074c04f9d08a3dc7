, isr_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_path ORDER BY event_time DESC, generation DESC, event_type ASC) AS rn
    FROM (SELECT DISTINCT * FROM landing_objects WHERE ends_with(object_path, '.json') OR ends_with(object_path, '.json.gz'))
  ) WHERE rn = 1 AND event_type = 'OBJECT_FINALIZE'
), isr_loaded AS (
  SELECT 'benefits' AS feed, file_path, count(*) AS n FROM benefit_records GROUP BY file_path
  UNION ALL SELECT 'offers', file_path, count(*) FROM offer_records GROUP BY file_path
  UNION ALL SELECT 'jobseekers', file_path, count(*) FROM jobseeker_records GROUP BY file_path
  UNION ALL SELECT 'census', file_path, count(*) FROM census_observations GROUP BY file_path
)
SELECT l.object_path, split_part(l.object_path, '/', 2) AS feed, l.size_bytes,
  CAST(coalesce(r.n, 0) AS BIGINT) AS n_records,
  CASE WHEN coalesce(r.n, 0) > 0 THEN 'loaded' ELSE 'pending' END AS status
FROM isr_latest l
LEFT JOIN isr_loaded r ON r.feed = split_part(l.object_path, '/', 2)
  AND r.file_path = regexp_replace(l.object_path, '\.gz$', '')
