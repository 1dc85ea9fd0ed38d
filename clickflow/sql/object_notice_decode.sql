WITH n AS (
  SELECT *, url_decode(object_key) AS source_file FROM landed_objects
)
SELECT bucket, source_file, 's3://' || bucket || '/' || source_file AS input_path, 's3://' || bucket || '/processed/' AS output_path,
       min(event_time) AS first_notice_at, CAST(count(DISTINCT notice_id) AS BIGINT) AS notices
FROM n
WHERE starts_with(event_name, 'ObjectCreated') AND starts_with(source_file, 'raw/') AND ends_with(source_file, '.json')
GROUP BY bucket, source_file
