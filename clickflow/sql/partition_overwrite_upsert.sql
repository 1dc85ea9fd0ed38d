-- with: upsert_events
SELECT * FROM upsert_events
