-- with: clean_events
SELECT * FROM clean_events
