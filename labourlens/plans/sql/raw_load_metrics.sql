, rlm_rows AS (
  SELECT 'benefits' AS feed, delivery_id, delivered_at,
    CASE WHEN json_valid(raw_data) THEN json_extract_string(raw_data, '$.annee_mois') END AS month_text,
    CAST(strlen(raw_data) AS BIGINT) AS bytes
  FROM benefit_records
  UNION ALL
  SELECT 'offers', delivery_id, delivered_at,
    CASE WHEN json_valid(raw_data) THEN json_extract_string(raw_data, '$.date') END, CAST(strlen(raw_data) AS BIGINT)
  FROM offer_records
  UNION ALL
  SELECT 'jobseekers', delivery_id, delivered_at,
    CASE WHEN json_valid(raw_data) THEN json_extract_string(raw_data, '$.date') END, CAST(strlen(raw_data) AS BIGINT)
  FROM jobseeker_records
  UNION ALL
  SELECT 'census', delivery_id, delivered_at, dimensions.TIME_PERIOD, CAST(NULL AS BIGINT)
  FROM census_observations
), rlm_grouped AS (
  SELECT feed, delivery_id,
    CASE WHEN regexp_full_match(left(month_text, 4), '[0-9]{4}') THEN left(month_text, 4) END AS year,
    max(delivered_at) AS delivered_at, count(*) AS n_records, CAST(sum(bytes) AS BIGINT) AS payload_bytes
  FROM rlm_rows GROUP BY 1, 2, 3
)
SELECT feed, delivery_id, year, delivered_at, n_records, payload_bytes,
  round(payload_bytes / 1048576, 3) AS payload_mib
FROM rlm_grouped
