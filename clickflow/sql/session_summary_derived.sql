-- with: sessionize
SELECT reconstructed_session_id AS session_id, user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS session_revenue,
       CAST(floor(epoch(max(event_timestamp))) - floor(epoch(min(event_timestamp))) AS BIGINT) AS session_duration_sec,
       count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
FROM sessionize GROUP BY reconstructed_session_id, user_id
