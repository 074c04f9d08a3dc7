, cc_pages AS (
  SELECT *,
    coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS counted,
    TRY_CAST(regexp_extract(request, '(?:^|&)page=([^&]*)', 1) AS INTEGER) AS page_number,
    TRY_CAST(regexp_extract(request, '(?:^|&)startPeriod=([^&]*)', 1) AS INTEGER) AS year
  FROM api_pages WHERE feed = 'census'
), cc_latest AS (
  SELECT *, coalesce(TRY_CAST(json_extract(body, '$.paging.isLast') AS BOOLEAN), true) AS is_last FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request ORDER BY requested_at DESC, page_id DESC) AS rn
    FROM cc_pages WHERE counted
  ) WHERE rn = 1
), cc_years AS (
  SELECT y.run_id, y.year, least(coalesce(l.last_page, 500), 500) AS needed, l.last_page
  FROM (SELECT DISTINCT run_id, year FROM cc_pages) y
  LEFT JOIN (SELECT run_id, year, min(page_number) AS last_page FROM cc_latest WHERE is_last GROUP BY 1, 2) l
    ON l.run_id = y.run_id AND l.year = y.year
), cc_present AS (
  SELECT c.run_id, c.year, count(DISTINCT p.page_number) AS present
  FROM cc_years c JOIN cc_latest p ON p.run_id = c.run_id AND p.year = c.year
  WHERE p.page_number BETWEEN 1 AND c.needed
  GROUP BY c.run_id, c.year
), cc_complete AS (
  SELECT c.run_id
  FROM cc_years c LEFT JOIN cc_present p ON p.run_id = c.run_id AND p.year = c.year
  GROUP BY c.run_id
  HAVING bool_and(coalesce(p.present, 0) = c.needed AND NOT (c.last_page IS NULL AND coalesce(p.present, 0) = 500))
), cc_observations AS (
  SELECT p.run_id, p.year, unnest(CAST(json_extract(p.body, '$.observations') AS JSON[])) AS observation
  FROM cc_latest p JOIN cc_years c ON p.run_id = c.run_id AND p.year = c.year
  WHERE p.page_number BETWEEN 1 AND c.needed AND json_type(json_extract(p.body, '$.observations')) = 'ARRAY'
    AND p.run_id IN (SELECT run_id FROM cc_complete)
)
SELECT run_id, year, CAST(observation AS VARCHAR) AS observation FROM cc_observations
