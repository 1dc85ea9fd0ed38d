-- with: parse_timestamps
SELECT * FROM parse_timestamps
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')
