-- with: clean_events
SELECT event_date, category, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS revenue
FROM clean_events GROUP BY event_date, category
