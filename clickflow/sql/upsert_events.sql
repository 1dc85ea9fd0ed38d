-- with: clean_events
SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp,
       event_date, year, month, day
FROM warehouse_events w
WHERE NOT EXISTS (SELECT 1 FROM clean_events b WHERE b.event_id IS NOT DISTINCT FROM w.event_id)
UNION ALL
SELECT event_id, user_id, session_id, event_type, product_id, category, price, event_timestamp,
       event_date, year, month, day
FROM clean_events
