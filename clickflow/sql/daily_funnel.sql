-- with: clean_events
WITH s AS (
  SELECT session_id, min(event_timestamp) AS start_ts, bool_or(event_type = 'view') AS v,
         bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'purchase') AS p
  FROM clean_events GROUP BY session_id
)
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE v) AS BIGINT) AS view_sessions, CAST(count(*) FILTER (WHERE c) AS BIGINT) AS cart_sessions,
       CAST(count(*) FILTER (WHERE p) AS BIGINT) AS purchase_sessions
FROM s GROUP BY 1
