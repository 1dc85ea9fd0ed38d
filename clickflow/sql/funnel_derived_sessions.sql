-- with: sessionize
WITH s AS (
  SELECT reconstructed_session_id, bool_or(event_type = 'view') AS v, bool_or(event_type = 'add_to_cart') AS c,
         bool_or(event_type = 'purchase') AS p
  FROM sessionize GROUP BY reconstructed_session_id
)
SELECT CAST(count(*) FILTER (WHERE v) AS BIGINT) AS view_sessions, CAST(count(*) FILTER (WHERE c) AS BIGINT) AS cart_sessions,
       CAST(count(*) FILTER (WHERE p) AS BIGINT) AS purchase_sessions
FROM s
