-- with: clean_events
SELECT category, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS revenue,
       CAST((20000 * count(*) FILTER (WHERE event_type = 'purchase') + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS conversion_rate
FROM clean_events GROUP BY category ORDER BY revenue DESC, category ASC NULLS LAST
