-- with: clean_events
SELECT CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS revenue
FROM clean_events GROUP BY 1
