-- with: clean_events
SELECT event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau, CAST(count(*) AS BIGINT) AS event_count,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS revenue
FROM clean_events GROUP BY event_date ORDER BY event_date
