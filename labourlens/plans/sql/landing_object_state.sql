, los_distinct AS (SELECT DISTINCT * FROM landing_objects),
los_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_path ORDER BY event_time DESC, generation DESC, event_type ASC) AS rn
    FROM los_distinct) WHERE rn = 1
), los_versions AS (
  SELECT object_path, count(DISTINCT generation) FILTER (WHERE event_type = 'OBJECT_FINALIZE') AS n_versions
  FROM los_distinct GROUP BY object_path
), los_notifications AS (
  SELECT object_path, count(*) AS n_notifications FROM landing_objects GROUP BY object_path
)
SELECT l.object_path, l.generation, l.size_bytes, l.event_time, l.content_encoding,
  l.event_type = 'OBJECT_FINALIZE' AS is_present, v.n_versions, n.n_notifications,
  ends_with(l.object_path, '.keep') AS is_placeholder
FROM los_latest l JOIN los_versions v USING (object_path) JOIN los_notifications n USING (object_path)
