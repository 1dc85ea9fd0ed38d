SELECT event_id,
       CAST(count(DISTINCT (user_id, session_id, event_type, product_id, category, price, event_timestamp)) AS BIGINT)
         AS versions,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id
HAVING count(DISTINCT (user_id, session_id, event_type, product_id, category, price, event_timestamp)) >= 2
