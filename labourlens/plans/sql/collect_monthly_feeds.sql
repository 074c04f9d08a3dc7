, cm_pages AS (
  SELECT *,
    coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS counted,
    TRY_CAST(regexp_extract(request, '(?:^|&)limit=([^&]*)', 1) AS INTEGER) AS page_limit,
    TRY_CAST(regexp_extract(request, '(?:^|&)offset=([^&]*)', 1) AS BIGINT) AS page_offset,
    TRY_CAST(regexp_extract(regexp_extract(request, '(?:^|&)where=([^&]*)', 1), '([0-9]{4})', 1) AS INTEGER) AS year
  FROM api_pages WHERE feed IN ('benefits', 'offers', 'jobseekers')
), cm_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request ORDER BY requested_at DESC, page_id DESC) AS rn
    FROM cm_pages WHERE counted
  ) WHERE rn = 1
), cm_expected AS (
  SELECT run_id, year, unnest(generate_series(0, total - 1, 100)) AS page_offset FROM (
    SELECT run_id, year, TRY_CAST(json_extract_string(body, '$.total_count') AS BIGINT) AS total
    FROM cm_latest WHERE page_limit <> 100
  ) WHERE total > 0
), cm_missing AS (
  SELECT DISTINCT e.run_id FROM cm_expected e
  LEFT JOIN (SELECT DISTINCT run_id, year, page_offset FROM cm_latest WHERE page_limit = 100) p
    ON p.run_id = e.run_id AND p.year = e.year AND p.page_offset = e.page_offset
  WHERE p.run_id IS NULL
), cm_records AS (
  SELECT run_id, feed, year, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS record
  FROM cm_latest
  WHERE page_limit = 100 AND json_type(json_extract(body, '$.results')) = 'ARRAY'
    AND run_id NOT IN (SELECT run_id FROM cm_missing)
)
SELECT run_id, feed, year,
  CAST(CASE WHEN feed = 'benefits' THEN json_merge_patch(record, '{"geo_departement": null, "geo_centre": null}')
    ELSE record END AS VARCHAR) AS record
FROM cm_records
