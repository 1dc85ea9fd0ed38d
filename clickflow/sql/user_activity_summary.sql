-- with: clean_events
SELECT user_id, CAST(count(DISTINCT coalesce(session_id, chr(0) || 'null')) AS BIGINT) AS sessions,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS revenue,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       CAST(count(DISTINCT event_date) AS BIGINT) AS active_days
FROM clean_events GROUP BY user_id
