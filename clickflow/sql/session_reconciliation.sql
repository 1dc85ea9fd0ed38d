-- with: sessionize
WITH g AS (
  SELECT session_id, user_id, reconstructed_session_id,
         CAST(floor(epoch(event_timestamp)) AS BIGINT)
           - lag(CAST(floor(epoch(event_timestamp)) AS BIGINT)) OVER (
               PARTITION BY session_id, user_id ORDER BY CAST(floor(epoch(event_timestamp)) AS BIGINT)) AS gap
  FROM sessionize WHERE session_id IS NOT NULL
)
SELECT session_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT reconstructed_session_id) AS BIGINT) AS derived_sessions,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_sec, count(DISTINCT reconstructed_session_id) > 1 AS split
FROM g GROUP BY session_id
