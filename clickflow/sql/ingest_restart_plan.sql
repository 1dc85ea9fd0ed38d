WITH n AS (
  SELECT DISTINCT notice_id, event_time, event_name, url_decode(object_key) AS source_file FROM landed_objects
), files AS (
  SELECT source_file, arg_max(starts_with(event_name, 'ObjectCreated'), (event_time, NOT starts_with(event_name, 'ObjectCreated'))) AS created_last,
         min(event_time) FILTER (WHERE starts_with(event_name, 'ObjectCreated')) AS landed_at
  FROM n WHERE starts_with(source_file, 'raw/') AND ends_with(source_file, '.json') GROUP BY source_file
), runs AS (
  SELECT source_file, count(*) AS attempts, arg_max(status, (started_at, run_id)) AS last_status,
         bool_or(status = 'succeeded') AS done
  FROM ingest_log GROUP BY source_file
)
SELECT f.source_file, f.landed_at, CAST(coalesce(r.attempts, 0) AS BIGINT) AS attempts, r.last_status
FROM files f LEFT JOIN runs r ON f.source_file = r.source_file
WHERE f.created_last AND NOT coalesce(r.done, false)
