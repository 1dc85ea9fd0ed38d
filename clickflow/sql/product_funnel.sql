-- with: clean_events
WITH s AS (
  SELECT product_id, session_id, bool_or(event_type = 'view') AS v, bool_or(event_type = 'add_to_cart') AS c,
         bool_or(event_type = 'purchase') AS p
  FROM clean_events WHERE product_id IS NOT NULL GROUP BY product_id, session_id
)
SELECT product_id, CAST(count(*) FILTER (WHERE v) AS BIGINT) AS view_sessions,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS cart_sessions, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS purchase_sessions
FROM s GROUP BY product_id
