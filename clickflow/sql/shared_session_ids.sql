-- with: clean_events
SELECT session_id, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events,
       list_sort(list(DISTINCT user_id)) AS user_ids, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM clean_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
