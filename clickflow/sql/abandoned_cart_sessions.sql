-- with: clean_events
SELECT session_id, CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS cart_removes,
       CAST(coalesce(sum(CASE WHEN event_type = 'add_to_cart' THEN round(price * 100) END), 0) / 100.0 AS DOUBLE) AS cart_value,
       max(event_timestamp) AS last_event
FROM clean_events WHERE session_id IS NOT NULL GROUP BY session_id
HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
