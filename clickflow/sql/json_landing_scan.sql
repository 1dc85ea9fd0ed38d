WITH l AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM landing_lines
  WHERE NOT regexp_full_match(line, '\s*')
)
SELECT j ->> '$.event_id' AS event_id, j ->> '$.user_id' AS user_id, j ->> '$.session_id' AS session_id,
       j ->> '$.event_type' AS event_type, j ->> '$.product_id' AS product_id, j ->> '$.category' AS category,
       CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.price' AS DOUBLE) END AS price,
       j ->> '$.event_timestamp' AS event_timestamp, source_file, line_no, landed_at
FROM l
