-- with: clean_events
WITH g AS (
  SELECT *, CAST(floor(epoch(event_timestamp)) AS BIGINT) AS sec FROM clean_events
), f AS (
  SELECT *, CASE WHEN lag(sec) OVER (PARTITION BY user_id ORDER BY sec) IS NULL
                   OR sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) > 1800 THEN 1 ELSE 0 END AS new_session
  FROM g
)
SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp, source_file, landed_at,
       event_date, year, month, day,
       user_id || '_' || CAST(sum(new_session) OVER (PARTITION BY user_id ORDER BY sec
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR)
         AS reconstructed_session_id
FROM f
