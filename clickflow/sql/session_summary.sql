-- with: clean_events
WITH pairs AS (
  SELECT session_id, user_id, min(event_timestamp) AS s, max(event_timestamp) AS e,
         CAST(count(*) AS BIGINT) AS event_count,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
         CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS session_revenue
  FROM clean_events GROUP BY session_id, user_id
), bounds AS (
  SELECT session_id, min(s) AS session_start, max(e) AS session_end FROM pairs GROUP BY session_id
)
SELECT p.session_id, p.user_id, b.session_start, b.session_end, p.event_count, p.purchase_count, p.session_revenue,
       CAST(floor(epoch(b.session_end)) - floor(epoch(b.session_start)) AS BIGINT) AS session_duration_sec,
       p.purchase_count > 0 AS converted
FROM pairs p JOIN bounds b ON p.session_id IS NOT DISTINCT FROM b.session_id
