-- with: clean_events
SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp, source_file, landed_at
FROM clean_events
